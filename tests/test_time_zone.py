"""Wall-clock semantics must not depend on the session time zone."""

import pytest

from basketry import jobs
from basketry.functions import start_of_hour, whole_days_between
from basketry.operators import cleaning, rollup
from basketry.streaming import feed
from tests.compare import differences, duckdb_frame

CASES = {
    "clean_transactions": (jobs.clean_transactions, cleaning.CLEAN_TRANSACTIONS_SQL),
    "customer_lifecycle": (jobs.customer_lifecycle, rollup.CUSTOMER_LIFECYCLE_SQL),
    "late_line_quarantine": (jobs.late_line_quarantine, feed.LATE_LINE_QUARANTINE_SQL),
    "stream_hourly_revenue": (jobs.stream_hourly_revenue, feed.STREAM_HOURLY_REVENUE_SQL),
}


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name", sorted(CASES))
def test_same_result_in_a_zone_with_daylight_saving(new_york, small_dir, name):
    job, sql = CASES[name]
    assert differences(job(new_york, small_dir), duckdb_frame(small_dir, sql)) == []


def test_times_inside_the_daylight_saving_gap(new_york):
    times = new_york.sql("""SELECT TIMESTAMP_NTZ'2023-03-11 03:00:00' AS start,
                                   TIMESTAMP_NTZ'2023-03-12 02:30:00' AS end""")
    row = times.select(whole_days_between("start", "end").alias("days"),
                       start_of_hour("end").cast("string").alias("hour")).first()
    assert (row["days"], row["hour"]) == (0, "2023-03-12 02:00:00")
