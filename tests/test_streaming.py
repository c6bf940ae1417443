"""The feed job over several micro-batches, stopped and restarted midway."""

import os
import time

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from basketry import jobs
from basketry.operators import cleaning, rollup
from basketry.streaming import feed, landing as landing_stream
from tests.compare import differences, duckdb_frame
from tests.invoices import line, lines_frame


def split_feed(src: str, folder: str, parts: int) -> list[str]:
    table = pq.read_table(src).sort_by("feed_id")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def feed_run(spark, small_dir, tmp_path_factory):
    base = tmp_path_factory.mktemp("feed")
    incoming, staged = str(base / "incoming"), str(base / "staged")
    parts = split_feed(os.path.join(small_dir, "line_feed.parquet"), staged, 5)
    os.makedirs(incoming)
    store = feed.FeedTables(str(base / "store"))
    late = feed.FeedTables(str(base / "late"))
    for group in (parts[:2], parts[2:]):
        for p in group:
            os.link(p, os.path.join(incoming, os.path.basename(p)))
        stream = feed.read_feed_stream(spark, incoming, max_files_per_trigger=1)
        feed.start_feed_job(stream, store).awaitTermination()
        feed.start_rollup_job(feed.read_feed_stream(spark, incoming, max_files_per_trigger=1),
                              store).awaitTermination()
        feed.start_monthly_job(feed.read_feed_stream(spark, incoming, max_files_per_trigger=1),
                               store).awaitTermination()
        feed.start_late_quarantine(feed.read_feed_stream(spark, incoming), late).awaitTermination()
    return store, late


CASES = {
    "dedup": (feed.deduplicated, feed.STREAM_DEDUP_DELIVERIES_SQL),
    "clean": (feed.clean_lines, feed.STREAM_CLEAN_LINES_SQL),
    "country": (feed.country_revenue, feed.STREAM_COUNTRY_REVENUE_SQL),
    "hourly": (feed.hourly_revenue, feed.STREAM_HOURLY_REVENUE_SQL),
    "rollup": (feed.customer_rollup_table, feed.STREAM_CUSTOMER_ROLLUP_SQL),
    "monthly": (feed.monthly_revenue_table, feed.STREAM_MONTHLY_REVENUE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_restarted_feed_equals_batch_result(spark, small_dir, feed_run, name):
    store, _ = feed_run
    reader, sql = CASES[name]
    assert differences(reader(spark, store), duckdb_frame(small_dir, sql)) == []


def test_micro_batches_were_used(spark, feed_run):
    store, _ = feed_run
    batches = spark.read.parquet(store.path("deduplicated")).select("batch_id").distinct().count()
    assert batches == 5


def test_late_quarantine(spark, small_dir, feed_run):
    _, late = feed_run
    assert differences(feed.late_lines(spark, late),
                       duckdb_frame(small_dir, feed.LATE_LINE_QUARANTINE_SQL)) == []


def test_landing_stream_loads_each_file_once(spark, small_dir, tmp_path_factory):
    base = tmp_path_factory.mktemp("landing")
    incoming = str(base / "incoming")
    table = pq.read_table(os.path.join(small_dir, "landing_files.parquet")).sort_by(
        "modification_time")
    os.makedirs(incoming)
    root = str(base / "out")
    half = table.num_rows // 2
    for i, chunk in enumerate((table.slice(0, half), table.slice(half))):
        path = os.path.join(incoming, f"files-{i}.parquet")
        pq.write_table(chunk, path)
        stream = landing_stream.read_landing_table_stream(spark, incoming)
        landing_stream.start_landing_ingest(stream, root).awaitTermination()
    rows = landing_stream.raw_lines(spark, root)
    assert rows.count() == rows.select("source", "row_no").distinct().count()
    assert sorted(map(tuple, rows.collect())) == \
        sorted(map(tuple, jobs.ingest_landing_files(spark, small_dir).collect()))


def test_closed_windows_are_final(spark, feed_run):
    store, _ = feed_run
    closed = feed.closed_hourly_windows(spark, store)
    running = feed.hourly_revenue(spark, store)
    assert closed.count() == closed.select("window_start").distinct().count()
    joined = closed.alias("c").join(running.alias("r"), "window_start")
    assert joined.filter("c.lines != r.lines OR abs(c.revenue - r.revenue) > 1e-6").count() == 0
    assert closed.count() > 0


def test_latest_snapshot_equals_running_totals(spark, feed_run):
    store, _ = feed_run
    latest = (spark.read.parquet(store.path("country_totals")).filter("batch_id = 4")
              .selectExpr("Country", "lines", "CAST(revenue AS DOUBLE) AS revenue"))
    assert sorted(map(tuple, latest.collect()), key=str) == \
        sorted(map(tuple, feed.country_revenue(spark, store).collect()), key=str)


def test_dedup_does_not_depend_on_batch_order(spark, small_dir, tmp_path_factory):
    """Files processed out of arrival order still give each line exactly once."""
    base = tmp_path_factory.mktemp("shuffled")
    staged, incoming = str(base / "staged"), str(base / "incoming")
    parts = split_feed(os.path.join(small_dir, "line_feed.parquet"), staged, 4)
    os.makedirs(incoming)
    for rank, src in enumerate(reversed(parts)):
        dst = os.path.join(incoming, f"late-first-{rank}.parquet")
        os.link(src, dst)
        stamp = time.time() - 500 + rank
        os.utime(dst, (stamp, stamp))
    store = feed.FeedTables(str(base / "store"))
    feed.start_feed_job(feed.read_feed_stream(spark, incoming, max_files_per_trigger=1),
                        store, outputs=()).awaitTermination()
    lines = feed.deduplicated(spark, store).drop("feed_id", "arrived_at")
    want = duckdb_frame(small_dir, feed.STREAM_DEDUP_DELIVERIES_SQL)
    assert lines.count() == len(want)
    assert lines.distinct().count() == len(want)


class FailingOnce(feed.FeedHandler):
    """Fails after writing one batch's outputs, before the batch commits."""

    def __init__(self, tables, fail_at):
        super().__init__(tables, frozenset(("country", "hourly")))
        self.fail_at = fail_at

    def __call__(self, touched, batch_id):
        super().__call__(touched, batch_id)
        if batch_id == self.fail_at:
            raise RuntimeError("simulated failure after the writes")


def test_replayed_batch_is_counted_once(spark, small_dir, tmp_path_factory):
    base = tmp_path_factory.mktemp("replay")
    incoming = str(base / "incoming")
    split_feed(os.path.join(small_dir, "line_feed.parquet"), incoming, 4)
    store = feed.FeedTables(str(base / "store"))
    stream = feed.read_feed_stream(spark, incoming, max_files_per_trigger=1)
    with pytest.raises(Exception):
        feed.start_feed_job(stream, store, handler=FailingOnce(store, 2)).awaitTermination()
    feed.start_feed_job(feed.read_feed_stream(spark, incoming, max_files_per_trigger=1),
                        store).awaitTermination()
    for reader, sql in ((feed.country_revenue, feed.STREAM_COUNTRY_REVENUE_SQL),
                        (feed.clean_lines, feed.STREAM_CLEAN_LINES_SQL),
                        (feed.hourly_revenue, feed.STREAM_HOURLY_REVENUE_SQL)):
        assert differences(reader(spark, store), duckdb_frame(small_dir, sql)) == []


def test_streams_read_tables_stored_as_folders(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    split_feed(os.path.join(small_dir, "line_feed.parquet"), os.path.join(folder, "line_feed.parquet"), 3)
    files = spark.read.parquet(os.path.join(small_dir, "landing_files.parquet"))
    files.repartition(3).write.parquet(os.path.join(folder, "landing_files.parquet"))
    for name, sql in (("dedup_deliveries", feed.STREAM_DEDUP_DELIVERIES_SQL),
                      ("clean_lines", feed.STREAM_CLEAN_LINES_SQL),
                      ("country_revenue", feed.STREAM_COUNTRY_REVENUE_SQL),
                      ("hourly_revenue", feed.STREAM_HOURLY_REVENUE_SQL),
                      ("customer_rollup", feed.STREAM_CUSTOMER_ROLLUP_SQL),
                      ("monthly_revenue", feed.STREAM_MONTHLY_REVENUE_SQL)):
        got = getattr(jobs, f"stream_{name}")(spark, folder)
        assert differences(got, duckdb_frame(small_dir, sql)) == [], name
    assert differences(jobs.late_line_quarantine(spark, folder),
                       duckdb_frame(small_dir, feed.LATE_LINE_QUARANTINE_SQL)) == []
    assert jobs.stream_landing_ingest(spark, folder).count() == \
        jobs.ingest_landing_files(spark, small_dir).count()


def test_rollup_keeps_each_clean_line_and_invoice_once(spark, workdir):
    first = [line(1, "1", "A"), line(1, "1", "A"), line(1, "1", "B", text=None, country=None),
             line(1, None, "A"), line(None, "2", "A"), line(2, "C3", "A")]
    later = [first[0], first[2], line(1, "1", "C"), line(2, "4", "A", time=None),
             line(2, None, "A", units=None), line(3, "5", "A", price=float("nan")), line(3, "5", "A")]
    folder = os.path.join(workdir, "incoming")
    store = feed.FeedTables(os.path.join(workdir, "store"))
    for i, rows in enumerate((first, later)):
        (lines_frame(spark, rows).coalesce(1)
         .select(F.monotonically_increasing_id().alias("feed_id"),
                 F.lit("2023-01-02").cast("timestamp_ntz").alias("arrived_at"), "*")
         .write.mode("append").parquet(folder))
        query = feed.start_rollup_job(feed.read_feed_stream(spark, folder), store)
        query.awaitTermination()
    wanted = rollup.customer_rollup(cleaning.clean_transactions(lines_frame(spark, first + later)))
    assert differences(feed.customer_rollup_table(spark, store), wanted.toPandas()) == []
    kept = [op.numRowsTotal for op in query.recentProgress[-1].stateOperators
            if op.operatorName == "dedupe"]
    # Three invoices and five lines; lines that fail the cleaning rules take no room.
    assert sorted(kept) == [3, 5]
