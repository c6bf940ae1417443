"""Column functions on small hand-written inputs."""

from datetime import datetime

import pytest

from basketry.functions import (
    missing_to_null, parse_invoice_date, round_half_even, text_to_decimal_number,
    text_to_whole_number, weekend_flag, whole_days_between,
)

DATES = [
    ("2023-05-09 10:20:00", datetime(2023, 5, 9, 10, 20)),
    ("2023-05-09 10:20", datetime(2023, 5, 9, 10, 20)),
    ("2023-05-09T10:20", datetime(2023, 5, 9, 10, 20)),
    ("2023-05-09T10:20:07", datetime(2023, 5, 9, 10, 20, 7)),
    ("5/9/2023 10:20", datetime(2023, 5, 9, 10, 20)),
    ("05/09/2023 9:05:30", datetime(2023, 5, 9, 9, 5, 30)),
    ("12/31/2023 0:00", datetime(2023, 12, 31, 0, 0)),
    ("2023-02-30 12:00:00", None),
    ("13/1/2023 1:00", None),
    ("not a date", None),
    ("TBD", None),
    ("", None),
    (" 2023-05-09 10:20:00", None),
    ("2023-05-09 10:20:00 ", None),
    ("2023-05-09 10:20:00\n", None),
    ("2023-05-09 10:20:00.5", None),
    ("2023-5-9 10:20:00", None),
    ("2023-05-09 24:00:00", None),
    ("2023-05-09 10:20:60", None),
]


def test_invoice_dates(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "t string")
    got = dict(df.select("t", parse_invoice_date("t").alias("p")).collect())
    assert got == dict(DATES)


@pytest.mark.parametrize("text,whole,decimal", [
    ("12", 12, 12.0), ("+3", 3, 3.0), ("-2", -2, -2.0), ("12.0", None, 12.0),
    ("16012.0", None, 16012.0), (".5", None, 0.5), ("1e3", None, 1000.0),
    ("NaN", None, None), ("N/A", None, None), ("", None, None), (" 12", None, None),
    ("12 ", None, None), ("x", None, None), ("inf", None, None),
])
def test_number_texts(spark, text, whole, decimal):
    row = spark.createDataFrame([(text,)], "t string").select(
        text_to_whole_number("t").alias("w"), text_to_decimal_number("t").alias("d")).first()
    assert (row["w"], row["d"]) == (whole, decimal)


def test_missing_tokens_are_exact(spark):
    texts = ["NA", "na", "N/A", "#N/A", "None", "none", "NULL", "null", " NA", "-nan", "1.#IND"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = dict(df.select("t", missing_to_null("t").alias("v")).collect())
    assert [t for t in texts if got[t] is None] == \
        ["NA", "N/A", "#N/A", "None", "NULL", "null", "-nan", "1.#IND"]


def test_rounding_and_calendar(spark):
    df = spark.createDataFrame(
        [(2.675, 0.125, 2.5, datetime(2011, 1, 7, 23, 0), datetime(2011, 1, 8, 1, 0))],
        "a double, b double, c double, s timestamp_ntz, e timestamp_ntz")
    row = df.select(round_half_even("a", 2).alias("a"), round_half_even("b", 2).alias("b"),
                    round_half_even("c", 0).alias("c"),
                    whole_days_between("s", "e").alias("days"),
                    weekend_flag("s").alias("fri"), weekend_flag("e").alias("sat")).first()
    # 2.675 * 100 is exactly 267.5 in doubles, so it rounds to the even 268,
    # as data-frame libraries do; 0.125 and 2.5 are exact halves.
    assert (row["a"], row["b"], row["c"]) == (2.68, 0.12, 2.0)
    assert (row["days"], row["fri"], row["sat"]) == (0, 0, 1)
