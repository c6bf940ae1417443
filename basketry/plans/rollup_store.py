"""A stored customer roll-up that new lines are merged into.

A store is a list of folders, the first from the initial lines and one more per
merge.  Each holds

* ``customers``: sums, counts and bounds per customer, which add up;
* ``countries``: lines per customer and country, for the dominant country;
* ``invoices``: the invoices that this merge saw first.

A merge thus reads the new lines and these tables.  Stored lines are read only
for invoices that were in the store already, since a redelivered line can only
repeat a line of its own invoice.  A merge writes a folder of its own and changes
no other, so one that fails is repeated under a new name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions import exact_line_total, invoice_no_text, to_customer_id
from basketry.operators.cleaning import (
    REQUIRED_COLUMNS, passing_lines, with_line_features,
)
from basketry.operators.rollup import ROLLUP_COLUMNS
from basketry.paths import join_path
from basketry.session import checkpoint_dir

INVOICE = ("CustomerID", "InvoiceNo")
SUMS = ("order_count", "lines", "total_quantity", "spend", "prices", "hours", "weekend_lines")

#: Invoices that are sent to every task at most, some 10 MB; more are joined by a shuffle.
BROADCAST_INVOICES = 100_000


@dataclass(frozen=True)
class RollupStore:
    """The folders of a stored roll-up, oldest first."""

    spark: SparkSession
    folders: tuple[str, ...]

    def latest(self, name: str) -> DataFrame:
        return self.spark.read.parquet(join_path(self.folders[-1], name))

    def invoices(self) -> DataFrame:
        return self.spark.read.parquet(*(join_path(f, "invoices") for f in self.folders))

    def customers(self) -> DataFrame:
        """One row per customer with the columns of the plain roll-up."""
        most = F.min(F.struct(-F.col("lines"), "Country"))["Country"]
        dominant = self.latest("countries").groupBy("CustomerID").agg(most.alias("dominant_country"))

        def mean(total: str):
            return F.col(total) / F.col("lines")

        return self.latest("customers").join(dominant, "CustomerID", "left").withColumns({
            "total_spend": F.col("spend").cast("double"), "avg_unit_price": mean("prices"),
            "avg_basket_size": mean("total_quantity"), "shopping_hour_mean": mean("hours"),
            "active_months": F.bit_count("months").cast("bigint"),
            "weekend_purchase_ratio": mean("weekend_lines")}).select(*ROLLUP_COLUMNS)


def _measures(clean: DataFrame, new_invoices: DataFrame) -> DataFrame:
    """What clean lines and first-seen invoices add to each customer."""
    lines = clean.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("Quantity").alias("total_quantity"),
        F.sum(exact_line_total("Quantity", "UnitPrice")).alias("spend"),
        F.sum("UnitPrice").alias("prices"), F.sum("InvoiceHour").alias("hours"),
        F.sum("WeekendFlag").alias("weekend_lines"),
        F.bit_or(F.expr("shiftleft(1, InvoiceMonth)")).alias("months"),
        F.min("InvoiceDate").alias("first_purchase"), F.max("InvoiceDate").alias("last_purchase"))
    orders = new_invoices.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("order_count"))
    return lines.join(orders, "CustomerID", "left").fillna(0, ["order_count"])


def _countries(clean: DataFrame) -> DataFrame:
    return (clean.filter("Country IS NOT NULL").groupBy("CustomerID", "Country")
            .agg(F.count(F.lit(1)).alias("lines")))


def _distinct_lines(lines: DataFrame) -> DataFrame:
    return passing_lines(lines).dropDuplicates(list(REQUIRED_COLUMNS))


def create_rollup_store(lines: DataFrame, folder: str) -> RollupStore:
    """Write the roll-up of ``lines`` as a new store in ``folder``, which must not exist."""
    checkpoint_dir(lines.sparkSession)
    clean = with_line_features(_distinct_lines(lines)).checkpoint(eager=True)
    clean.select(*INVOICE).distinct().write.parquet(join_path(folder, "invoices"))
    store = RollupStore(lines.sparkSession, (folder,))
    _measures(clean, store.invoices()).write.parquet(join_path(folder, "customers"))
    _countries(clean).write.parquet(join_path(folder, "countries"))
    return store


def _with_invoice(lines: DataFrame) -> DataFrame:
    """The lines with the customer and invoice number that a store knows them by."""
    return lines.withColumns({"_customer": to_customer_id("CustomerID"),
                              "_invoice": invoice_no_text("InvoiceNo")})


def _unstored_lines(arrived: DataFrame, stored_lines: DataFrame, continued: DataFrame) -> DataFrame:
    """The distinct lines ``arrived`` that equal no stored line.

    Only lines of the ``continued`` invoices can do so.  While these are few,
    no other line is shuffled, neither a stored one nor a new one.
    """
    def of_invoices(lines: DataFrame, how: str = "left_semi") -> DataFrame:
        return (_with_invoice(lines).join(continued, ["_customer", "_invoice"], how)
                .select(*arrived.columns))

    number = continued.count()
    if number == 0:
        return arrived
    few = number <= BROADCAST_INVOICES
    if few:
        continued = F.broadcast(continued)
    compared = of_invoices(arrived) if few else arrived
    stored = of_invoices(passing_lines(stored_lines)).withColumn("_stored", F.lit(True))
    new = (compared.withColumn("_stored", F.lit(False)).unionByName(stored)
           .groupBy(*arrived.columns).agg(F.max("_stored").alias("_stored"))
           .filter("NOT _stored").drop("_stored"))
    if few:
        new = new.unionByName(of_invoices(arrived, "left_anti"))
    return new.checkpoint(eager=True)


def merge_new_lines(store: RollupStore, stored_lines: DataFrame, new_lines: DataFrame,
                    folder: str) -> RollupStore:
    """The store with ``new_lines`` added, its new tables written to ``folder``.

    ``stored_lines`` are all lines merged so far.  New lines equal to one of them
    in all eight columns are left out, so a batch merged twice changes nothing.
    """
    checkpoint_dir(store.spark)
    arrived = _distinct_lines(new_lines).checkpoint(eager=True)
    known = store.invoices().toDF("_customer", "_invoice").withColumn("_known", F.lit(True))
    invoices = (_with_invoice(arrived).select("_customer", "_invoice").distinct()
                .join(known, ["_customer", "_invoice"], "left").checkpoint(eager=True))
    continued = invoices.filter("_known").drop("_known")
    clean = with_line_features(_unstored_lines(arrived, stored_lines, continued))
    (invoices.filter("_known IS NULL").drop("_known").toDF(*INVOICE)
     .write.parquet(join_path(folder, "invoices")))
    first_seen = store.spark.read.parquet(join_path(folder, "invoices"))
    both = store.latest("customers").unionByName(_measures(clean, first_seen))
    both.groupBy("CustomerID").agg(
        *(F.sum(c).alias(c) for c in SUMS), F.bit_or("months").alias("months"),
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase")).write.parquet(join_path(folder, "customers"))
    (store.latest("countries").unionByName(_countries(clean)).groupBy("CustomerID", "Country")
     .agg(F.sum("lines").alias("lines")).write.parquet(join_path(folder, "countries")))
    return RollupStore(store.spark, (*store.folders, folder))
