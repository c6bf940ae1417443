"""Monthly snapshots of the customer bands."""

import datetime

from basketry import jobs
from basketry.operators.cleaning import clean_transactions
from basketry.operators.history import segment_history
from tests.invoices import line, lines_frame


def test_last_snapshot_has_the_current_bands(spark, small_dir):
    history = jobs.segment_history(spark, small_dir)
    last = history.agg({"month": "max"}).first()[0]
    columns = ["CustomerID", "order_count", "total_spend", "recency_days", "spend_segment",
               "frequency_segment", "recency_segment"]
    got = {tuple(r) for r in history.filter(history["month"] == last).select(columns).collect()}
    assert got == {tuple(r) for r in jobs.customer_features(spark, small_dir).select(columns).collect()}


def test_snapshots_between_purchases_and_before_a_second_customer(spark):
    rows = [line(1, "1", units=2, time="2023-01-30 12:00"), line(1, "1", "B", time="2023-02-01 00:00"),
            line(2, "2", time="2023-04-01 12:00"), line(1, "3", time="2023-04-02 11:00")]
    got = {(r["month"], r["CustomerID"]): tuple(r)[2:] for r in
           segment_history(clean_transactions(lines_frame(spark, rows))).collect()}
    month = {m: datetime.date(2023, m, 1) for m in (1, 2, 4)}
    assert got == {
        (month[1], 1): (1, 2.0, 0, None, None, None),
        (month[2], 1): (1, 3.0, 0, None, None, None),
        (month[4], 1): (2, 4.0, 0, "High", "Frequent", "Fresh"),
        (month[4], 2): (1, 1.0, 0, "Low", "Rare", "Dormant")}
    assert segment_history(clean_transactions(lines_frame(spark, rows).limit(0))).count() == 0
