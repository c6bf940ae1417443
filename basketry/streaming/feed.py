"""Continuous processing of the live line feed.

The feed delivers invoice lines in arrival order; ``feed_id`` increases
with arrival, and a line may be delivered again later with a new
``feed_id``.  One streaming query keeps every derived table up to date:

1. A streaming aggregation keyed by the eight line columns (state in the
   state store, one entry per distinct line) keeps each line's smallest
   ``feed_id`` with its ``arrived_at``, and the timestamps of the batches
   that first saw and last touched it; in update mode each micro-batch
   emits the lines it touched.
2. ``foreachBatch`` keeps the lines first seen in this batch (first seen
   equals last touched).  Those first deliveries are appended to the
   deduplicated table and, cleaned, to the clean-lines table.
3. From the new clean lines the same handler appends partial aggregates
   per country and per invoice hour (summed when read) and a snapshot of
   the running totals.

The per-customer roll-up is a second query (:func:`rollup_stream`) whose
state lives entirely in the state store; each micro-batch appends the
customers it changed to a change log (latest row per customer wins).

Every write goes to a folder named by the batch id and overwrites it, so
a batch replayed after a failure rewrites the same files: with the
checkpoint, each line is counted exactly once across restarts.

Late deliveries (more than 48 hours after their invoice hour closed) are
listed by a second, stateless query appending to a file sink.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry.paths import join_path
from basketry.functions import (
    exact_line_total, nan_to_null, parse_invoice_date, start_of_hour,
)
from basketry.operators.cleaning import (
    PARSE_DATE_SQL, RAW_TYPES, REQUIRED_COLUMNS, has_customer, is_positive, not_cancelled,
    with_line_features,
)
from basketry.operators.rollup import ROLLUP_COLUMNS, ROLLUP_CTE, rollup_measures

FEED_SCHEMA = ("feed_id bigint, arrived_at timestamp_ntz, " +
               ", ".join(f"{c} {t}" for c, t in RAW_TYPES.items()))

LATE_AFTER_HOURS = 48
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_feed_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed folder as a stream of Parquet files, oldest first."""
    reader = (spark.readStream.schema(FEED_SCHEMA)
              .option("pathGlobFilter", file_glob).option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def normalized(feed: DataFrame) -> DataFrame:
    """Typed feed columns, NaN read as null so it equals a missing value."""
    cols = [F.col("feed_id"), F.col("arrived_at").cast("timestamp_ntz").alias("arrived_at")]
    for name, kind in RAW_TYPES.items():
        c = F.col(name).cast(kind)
        cols.append((nan_to_null(c) if kind == "double" else c).alias(name))
    return feed.select(*cols)


@dataclass(frozen=True)
class FeedTables:
    """Folder layout of everything the feed job maintains."""

    root: str

    def path(self, *names: str) -> str:
        return join_path(self.root, *names)

    @property
    def checkpoint(self) -> str:
        return self.path("_checkpoints", "lines")

    @property
    def late_checkpoint(self) -> str:
        return self.path("_checkpoints", "late")

    def batch(self, table: str, batch_id: int) -> str:
        return self.path(table, f"batch_id={batch_id}")


# ------------------------------------------------------------ the handler

def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _wall_clock(value) -> F.Column:
    """A naive datetime as a ``timestamp_ntz`` literal, free of any time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _larger(a, b):
    """The larger of two optional values."""
    present = [x for x in (a, b) if x is not None]
    return max(present) if present else None


class FeedHandler:
    """The ``foreachBatch`` body; see the module documentation."""

    def __init__(self, tables: FeedTables, outputs: frozenset[str]):
        self.tables = tables
        self.outputs = outputs

    def arrivals_before(self, spark: SparkSession, batch_id: int):
        """The latest arrival time seen before this batch, or None."""
        if batch_id == 0:
            return None
        prev = _read_or_none(spark, self.tables.batch("_marks", batch_id - 1))
        if prev is None:
            raise RuntimeError(f"arrival mark of batch {batch_id - 1} is missing")
        return prev.first()["arrival_hwm"]

    def __call__(self, touched: DataFrame, batch_id: int) -> None:
        spark = touched.sparkSession
        arrival_hwm = self.arrivals_before(spark, batch_id)
        touched = touched.persist()
        t = self.tables
        try:
            seen = touched.agg(F.max("_last_arrival").alias("a")).first()
            new_arrival_hwm = _larger(arrival_hwm, seen["a"])
            firsts = (touched.filter(F.col("_first_seen") == F.col("_touched_at"))
                      .select("feed_id", "arrived_at", *REQUIRED_COLUMNS))
            firsts.write.mode("overwrite").parquet(t.batch("deduplicated", batch_id))
            firsts = spark.read.parquet(t.batch("deduplicated", batch_id))
            clean = clean_feed_lines(firsts)
            clean.write.mode("overwrite").parquet(t.batch("clean_lines", batch_id))
            clean = spark.read.parquet(t.batch("clean_lines", batch_id))
            if "country" in self.outputs:
                (clean.groupBy("Country").agg(
                    F.count(F.lit(1)).alias("lines"),
                    F.sum(exact_line_total("Quantity", "UnitPrice")).alias("revenue"))
                 .write.mode("overwrite").parquet(t.batch("country_parts", batch_id)))
                self.snapshot(spark, "country_parts", "country_totals", batch_id, ["Country"])
            if "hourly" in self.outputs:
                hourly_parts(clean).write.mode("overwrite").parquet(t.batch("hourly_parts", batch_id))
                self.snapshot(spark, "hourly_parts", "hourly_totals", batch_id,
                              ["window_start", "window_end"])
                self.emit_closed_windows(spark, batch_id, arrival_hwm, new_arrival_hwm)
            (spark.createDataFrame([(new_arrival_hwm,)], "arrival_hwm timestamp_ntz")
             .write.mode("overwrite").parquet(t.batch("_marks", batch_id)))
        finally:
            touched.unpersist()

    def snapshot(self, spark: SparkSession, parts: str, table: str, batch_id: int,
                 keys: list[str]) -> None:
        """Writes the running totals as of this batch (one row per key).

        The totals of batch ``N`` are those of batch ``N - 1`` plus this
        batch's partial sums, so each batch reads one snapshot, not the
        whole history.  The per-batch partial sums remain the source of
        truth the tables are read from.
        """
        t = self.tables
        current = spark.read.parquet(t.batch(parts, batch_id))
        if batch_id > 0:
            current = current.unionByName(spark.read.parquet(t.batch(table, batch_id - 1))
                                          .select(*current.columns))
        totals = current.groupBy(*keys).agg(F.sum("lines").alias("lines"),
                                            F.sum("revenue").alias("revenue"))
        totals.write.mode("overwrite").parquet(t.batch(table, batch_id))

    def emit_closed_windows(self, spark: SparkSession, batch_id: int, before, after) -> None:
        """Appends the hour windows that closed during this batch.

        A window is closed once arrivals have passed its end plus the
        lateness allowance; after that no line can be counted in it.
        """
        if after is None:
            return
        close = F.col("window_end") + F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")
        closing = close < _wall_clock(after)
        if before is not None:
            closing = closing & (close >= _wall_clock(before))
        totals = spark.read.parquet(self.tables.batch("hourly_totals", batch_id))
        (totals.filter(closing).withColumn("revenue", F.col("revenue").cast("double"))
         .write.mode("overwrite").parquet(self.tables.batch("hourly_closed", batch_id)))


def clean_feed_lines(firsts: DataFrame) -> DataFrame:
    """Cleaning rules and line features, keeping the delivery columns.

    The input holds first deliveries only, so lines are already unique.
    """
    passing = (firsts.withColumn("_ts", parse_invoice_date("InvoiceDate"))
               .filter(has_customer() & F.col("_ts").isNotNull() & not_cancelled()
                       & is_positive()))
    return with_line_features(passing, keep=("feed_id", "arrived_at"))


def hourly_parts(clean: DataFrame, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Lines and exact revenue per invoice hour, late lines left out."""
    start = start_of_hour("InvoiceDate")
    end = start + F.expr("INTERVAL 1 HOUR")
    on_time = F.col("arrived_at") <= end + F.expr(f"INTERVAL {late_after_hours} HOURS")
    return (clean.filter(on_time)
            .groupBy(start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(exact_line_total("Quantity", "UnitPrice")).alias("revenue"))
            .withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR")))


def first_deliveries(feed: DataFrame) -> DataFrame:
    """Stateful step: per distinct line, its first delivery so far."""
    typed = normalized(feed)
    # In a micro-batch, current_timestamp() is that batch's fixed timestamp,
    # so a line is new in a batch exactly when it was first seen in it.
    stamped = typed.withColumn("_batch_time", F.current_timestamp())
    return stamped.groupBy(*REQUIRED_COLUMNS).agg(
        F.min("feed_id").alias("feed_id"),
        F.min_by("arrived_at", "feed_id").alias("arrived_at"),
        F.min("_batch_time").alias("_first_seen"),
        F.max("_batch_time").alias("_touched_at"),
        F.max("arrived_at").alias("_last_arrival"))


def start_feed_job(feed: DataFrame, tables: FeedTables,
                   outputs=("country", "hourly"), available_now: bool = True,
                   query_name: str | None = None,
                   handler: FeedHandler | None = None) -> StreamingQuery:
    """Starts the feed query (dedup, clean lines, country and hourly tables)."""
    spark = feed.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    writer = (first_deliveries(feed).writeStream.outputMode("update")
              .foreachBatch(handler or FeedHandler(tables, frozenset(outputs)))
              .option("checkpointLocation", tables.checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def rollup_stream(feed: DataFrame) -> DataFrame:
    """Streaming per-customer roll-up with all state in the state store.

    Lines are cleaned, deduplicated on the eight columns (the copies are
    equal, so which one stays does not matter), and fed into one aggregation
    per customer for the sums, means, months, country counts and dates.  The
    order count comes from each first-seen (customer, invoice) pair.  Repeated
    lines add no pair, so the pairs are taken from the lines as they arrive.
    A micro-batch only touches the state of its own lines, invoices and
    customers.
    """
    typed = normalized(feed).drop("feed_id", "arrived_at")
    passing = (typed.withColumn("_ts", parse_invoice_date("InvoiceDate"))
               .filter(has_customer() & F.col("_ts").isNotNull() & not_cancelled()
                       & is_positive()))
    clean = (with_line_features(passing.dropDuplicates(list(REQUIRED_COLUMNS)))
             .withColumn("_invoice", F.lit(0)))
    pairs = with_line_features(passing).dropDuplicates(["CustomerID", "InvoiceNo"])
    invoices = pairs.select(
        "CustomerID", "InvoiceNo",
        *[F.lit(None).cast(clean.schema[c].dataType).alias(c)
          for c in clean.columns if c not in ("CustomerID", "InvoiceNo", "_invoice")],
        F.lit(1).alias("_invoice"))
    return (clean.unionByName(invoices).groupBy("CustomerID")
            .agg(*rollup_measures(F.sum("_invoice").cast("bigint"))))


class RollupHandler:
    """Appends the updated customers of each micro-batch to the roll-up log."""

    def __init__(self, tables: FeedTables):
        self.tables = tables

    def __call__(self, updated: DataFrame, batch_id: int) -> None:
        (updated.select(*ROLLUP_COLUMNS).withColumn("_batch", F.lit(batch_id))
         .write.mode("overwrite").parquet(self.tables.batch("rollup_log", batch_id)))


def start_rollup_job(feed: DataFrame, tables: FeedTables,
                     available_now: bool = True) -> StreamingQuery:
    """Starts the state-store customer roll-up query."""
    feed.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    writer = (rollup_stream(feed).writeStream.outputMode("update")
              .foreachBatch(RollupHandler(tables))
              .option("checkpointLocation", tables.path("_checkpoints", "rollup")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def monthly_stream(feed: DataFrame) -> DataFrame:
    """Streaming lines, invoices, customers and revenue per calendar month.

    Distinct invoices and customers per month are counted as first-seen
    (month, invoice) and (month, customer) pairs from streaming dedups,
    unioned with the lines into one aggregation keyed by month.
    """
    typed = normalized(feed).drop("feed_id", "arrived_at")
    lines = typed.dropDuplicates(list(REQUIRED_COLUMNS))
    passing = (lines.withColumn("_ts", parse_invoice_date("InvoiceDate"))
               .filter(has_customer() & F.col("_ts").isNotNull() & not_cancelled()
                       & is_positive()))
    clean = (with_line_features(passing)
             .select(F.date_format("InvoiceDate", "yyyy-MM").alias("month"), "InvoiceNo",
                     "CustomerID", exact_line_total("Quantity", "UnitPrice").alias("_revenue")))

    def flagged(df, line, invoice, customer):
        return df.select("month", F.lit(line).alias("_line"), F.lit(invoice).alias("_invoice"),
                         F.lit(customer).alias("_customer"),
                         (F.col("_revenue") if line else F.lit(None).cast("decimal(38,6)"))
                         .alias("_revenue"))

    parts = (flagged(clean, 1, 0, 0)
             .unionByName(flagged(clean.dropDuplicates(["month", "InvoiceNo"]), 0, 1, 0))
             .unionByName(flagged(clean.dropDuplicates(["month", "CustomerID"]), 0, 0, 1)))
    return parts.groupBy("month").agg(
        F.sum("_line").cast("bigint").alias("lines"),
        F.sum("_invoice").cast("bigint").alias("invoices"),
        F.sum("_customer").cast("bigint").alias("customers"),
        F.sum("_revenue").alias("revenue"))


class MonthlyHandler:
    """Writes the months updated by each micro-batch (latest row per month wins)."""

    def __init__(self, tables: FeedTables):
        self.tables = tables

    def __call__(self, updated: DataFrame, batch_id: int) -> None:
        (updated.withColumn("_batch", F.lit(batch_id))
         .write.mode("overwrite").parquet(self.tables.batch("monthly_log", batch_id)))


def start_monthly_job(feed: DataFrame, tables: FeedTables,
                      available_now: bool = True) -> StreamingQuery:
    """Starts the state-store monthly revenue query."""
    feed.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    writer = (monthly_stream(feed).writeStream.outputMode("update")
              .foreachBatch(MonthlyHandler(tables))
              .option("checkpointLocation", tables.path("_checkpoints", "monthly")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def monthly_revenue_table(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """The latest row of every month in the monthly change log."""
    log = spark.read.parquet(tables.path("monthly_log"))
    cols = ["lines", "invoices", "customers", "revenue"]
    latest = log.groupBy("month").agg(F.max_by(F.struct(*cols), "_batch").alias("_r"))
    return latest.select("month", *[F.col(f"_r.{c}").alias(c) for c in cols]) \
        .withColumn("revenue", F.col("revenue").cast("double"))


def start_late_quarantine(feed: DataFrame, tables: FeedTables,
                          late_after_hours: int = LATE_AFTER_HOURS,
                          available_now: bool = True) -> StreamingQuery:
    """Stateless: every delivery arriving too long after its hour closed."""
    # Identifiers are reported as delivered (no NaN-to-null normalization).
    typed = feed.select(
        "feed_id", F.col("arrived_at").cast("timestamp_ntz").alias("arrived_at"),
        F.col("InvoiceNo").cast("string").alias("InvoiceNo"),
        F.col("CustomerID").cast("double").alias("CustomerID"),
        parse_invoice_date(F.col("InvoiceDate").cast("string")).alias("event_time"))
    closes = (start_of_hour("event_time")
              + F.expr(f"INTERVAL {late_after_hours + 1} HOURS"))
    late = (typed.filter(F.col("event_time").isNotNull() & (F.col("arrived_at") > closes))
            .select("feed_id", "InvoiceNo", "CustomerID", "event_time", "arrived_at",
                    F.timestamp_diff("SECOND", "event_time", "arrived_at")
                    .cast("bigint").alias("lateness_seconds")))
    writer = (late.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", tables.late_checkpoint)
              .option("path", tables.path("late_lines")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ----------------------------------------------------------- table views

def deduplicated(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """The first delivery of each distinct line so far."""
    return spark.read.parquet(tables.path("deduplicated")).drop("batch_id")


def clean_lines(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """The cleaned first deliveries so far."""
    return spark.read.parquet(tables.path("clean_lines")).drop("batch_id")


def country_revenue(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Lines and revenue per country so far (partial sums added up)."""
    parts = spark.read.parquet(tables.path("country_parts"))
    return parts.groupBy("Country").agg(F.sum("lines").alias("lines"),
                                        F.sum("revenue").cast("double").alias("revenue"))


def hourly_revenue(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Counted lines and revenue per hour window so far."""
    parts = spark.read.parquet(tables.path("hourly_parts"))
    return parts.groupBy("window_start", "window_end").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").cast("double").alias("revenue")
    ).select("window_start", "window_end", "lines", "revenue")


def customer_rollup_table(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """The latest roll-up row of every customer in the change log."""
    log = spark.read.parquet(tables.path("rollup_log"))
    latest = log.groupBy("CustomerID").agg(F.max_by(F.struct(*ROLLUP_COLUMNS[1:]), "_batch").alias("_r"))
    return latest.select("CustomerID", *[F.col(f"_r.{c}").alias(c) for c in ROLLUP_COLUMNS[1:]])


def closed_hourly_windows(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Hour windows emitted once final (arrivals past end plus 48 hours)."""
    return spark.read.parquet(tables.path("hourly_closed")).drop("batch_id")


def late_lines(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Deliveries quarantined as too late."""
    return spark.read.parquet(tables.path("late_lines"))


# ------------------------------------------------------- reference SQL
# DuckDB SQL stating the final tables after the whole feed has been read
# (views ``line_feed`` and, for the merge, ``invoice_lines``).

FEED_CTE = """ftyped AS (
  SELECT feed_id, CAST(arrived_at AS TIMESTAMP) AS arrived_at,
         CAST(InvoiceNo AS VARCHAR) AS InvoiceNo, CAST(StockCode AS VARCHAR) AS StockCode,
         CAST(Description AS VARCHAR) AS Description, CAST(Quantity AS BIGINT) AS Quantity,
         CAST(InvoiceDate AS VARCHAR) AS InvoiceDate,
         CASE WHEN isnan(UnitPrice) THEN NULL ELSE UnitPrice END AS UnitPrice,
         CASE WHEN isnan(CustomerID) THEN NULL ELSE CustomerID END AS CustomerID,
         CAST(Country AS VARCHAR) AS Country
  FROM line_feed),
firsts AS (
  SELECT MIN(feed_id) AS feed_id, arg_min(arrived_at, feed_id) AS arrived_at, InvoiceNo,
         StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
  FROM ftyped
  GROUP BY InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID,
           Country),
fparsed AS (SELECT *, """ + PARSE_DATE_SQL.format(d="InvoiceDate") + """ AS _ts FROM firsts),
fclean AS (
  SELECT feed_id, arrived_at, COALESCE(InvoiceNo, 'nan') AS InvoiceNo, StockCode,
         COALESCE(Description, 'Unknown Product') AS Description, Quantity,
         _ts AS InvoiceDate, UnitPrice, CAST(trunc(CustomerID) AS BIGINT) AS CustomerID, Country,
         Quantity * UnitPrice AS LineTotal, CAST(month(_ts) AS INT) AS InvoiceMonth,
         CAST(hour(_ts) AS INT) AS InvoiceHour,
         CAST(CASE WHEN isodow(_ts) >= 6 THEN 1 ELSE 0 END AS INT) AS WeekendFlag
  FROM fparsed
  WHERE CustomerID IS NOT NULL AND _ts IS NOT NULL
    AND NOT starts_with(COALESCE(InvoiceNo, 'nan'), 'C') AND Quantity > 0 AND UnitPrice > 0)"""

_EXACT = "CAST(SUM(CAST(Quantity AS DECIMAL(20,0)) * CAST(UnitPrice AS DECIMAL(18,6))) AS DOUBLE)"

STREAM_DEDUP_DELIVERIES_SQL = "WITH " + FEED_CTE + " SELECT * FROM firsts"
STREAM_CLEAN_LINES_SQL = "WITH " + FEED_CTE + " SELECT * FROM fclean"
STREAM_COUNTRY_REVENUE_SQL = "WITH " + FEED_CTE + \
    f" SELECT Country, COUNT(*) AS lines, {_EXACT} AS revenue FROM fclean GROUP BY Country"
STREAM_HOURLY_REVENUE_SQL = "WITH " + FEED_CTE + f"""
SELECT date_trunc('hour', InvoiceDate) AS window_start,
       date_trunc('hour', InvoiceDate) + INTERVAL 1 HOUR AS window_end,
       COUNT(*) AS lines, {_EXACT} AS revenue
FROM fclean WHERE arrived_at <= date_trunc('hour', InvoiceDate) + INTERVAL 49 HOUR
GROUP BY 1, 2"""
LATE_LINE_QUARANTINE_SQL = "WITH " + FEED_CTE + """
SELECT feed_id, InvoiceNo, CustomerID, event_time, arrived_at,
       CAST((epoch_us(arrived_at) - epoch_us(event_time)) // 1000000 AS BIGINT)
         AS lateness_seconds
FROM (SELECT feed_id, CAST(arrived_at AS TIMESTAMP) AS arrived_at,
             CAST(InvoiceNo AS VARCHAR) AS InvoiceNo, CustomerID,
             """ + PARSE_DATE_SQL.format(d="CAST(InvoiceDate AS VARCHAR)") + """ AS event_time
      FROM line_feed)
WHERE event_time IS NOT NULL AND arrived_at > date_trunc('hour', event_time) + INTERVAL 49 HOUR"""
STREAM_CUSTOMER_ROLLUP_SQL = "WITH " + ROLLUP_CTE.replace(
    "FROM invoice_lines)",
    """FROM (SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
             CustomerID, Country FROM line_feed))""") + " SELECT * FROM rollup"
STREAM_MONTHLY_REVENUE_SQL = "WITH " + FEED_CTE + """
SELECT strftime(InvoiceDate, '%Y-%m') AS month, COUNT(*) AS lines,
       COUNT(DISTINCT InvoiceNo) AS invoices, COUNT(DISTINCT CustomerID) AS customers,
       """ + _EXACT + """ AS revenue
FROM fclean GROUP BY 1"""
