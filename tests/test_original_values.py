"""Queries that pass lines through return their values as delivered."""

import math

import pytest

from basketry.operators import cleaning

ROWS = [("1", "A", "x", 1, "2023-01-02 10:00:00", float("nan"), 7.0, "Spain"),
        ("1", "A", "x", 1, "2023-01-02 10:00:00", None, 7.0, "Spain")]


@pytest.mark.parametrize("step", [cleaning.drop_missing_customer, cleaning.drop_invalid_dates,
                                  cleaning.drop_cancellations, cleaning.rejected_lines])
def test_nan_prices_stay_nan(spark, step):
    lines = spark.createDataFrame(ROWS, "InvoiceNo string, StockCode string, Description string, "
                                  "Quantity long, InvoiceDate string, UnitPrice double, "
                                  "CustomerID double, Country string")
    prices = [r["UnitPrice"] for r in step(lines).collect()]
    assert sorted(p is None for p in prices) == [False, True]
    assert any(p is not None and math.isnan(p) for p in prices)


def test_copies_come_back_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "COPIES_PER_BLOCK", 3)
    nan = float("nan")
    line = ("C1", "A", "x", 1, "2023-01-02 10:00:00")
    rows = [(*line, 2.5, 7.0, "Spain")] * 7 + [(*line, nan, nan, "Spain")] * 4 + \
        [(*line, nan, None, "Spain")] * 2 + [(*line, None, None, "Spain")]
    lines = spark.createDataFrame(rows, "InvoiceNo string, StockCode string, Description string, "
                                  "Quantity long, InvoiceDate string, UnitPrice double, "
                                  "CustomerID double, Country string")
    found = cleaning.rejected_lines(lines).collect()
    assert sorted(str(tuple(r)[:-1]) for r in found) == sorted(map(str, rows))
    reasons = [r["reason"] for r in found]
    assert sorted(set(reasons)) == ["cancellation", "duplicate", "missing_customer"]
    assert reasons.count("duplicate") == len(rows) - 2
