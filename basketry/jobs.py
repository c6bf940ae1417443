"""One callable per published query: ``job(spark, tables_dir) -> DataFrame``.

``tables_dir`` is a folder holding the input tables as Parquet
(``invoice_lines``, ``line_feed``, ``landing_files``).  Jobs that write
outputs put them in a fresh folder under the session's checkpoint folder
(the shared location the cluster names in ``spark.checkpoint.dir``) and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry import tables
from basketry.operators import (
    baskets, cleaning, cluster_quality, distributions, drift, forecast, history, products, ranking,
    recommend, rollup, settlement, sketches, summaries,
)
from basketry.operators.clustering import fit_kmeans, with_clusters
from basketry.operators.reduction import (
    SCALED_FEATURES, explained_variance_frame, fit_feature_model, loadings_frame, with_scaled,
    with_scores,
)
from basketry.plans import features as feature_plan
from basketry.plans import refresh, reports, rollup_store, scoring, segmentation
from basketry.plans.ingest import run_ingest
from basketry.session import checkpoint_dir, scratch_path
from basketry.sources import landing, sinks
from basketry.streaming import feed as feed_stream
from basketry.streaming import landing as landing_stream


# ------------------------------------------------------------------ inputs

def _lines(spark: SparkSession, d: str) -> DataFrame:
    return tables.invoice_lines(spark, d)


def _clean(spark: SparkSession, d: str) -> DataFrame:
    return cleaning.clean_transactions(_lines(spark, d))


def _profiles(spark: SparkSession, d: str) -> DataFrame:
    """Roll-up plus lifecycle days, one checkpointed row per customer."""
    return feature_plan.customer_profiles(_lines(spark, d))


def _banded(spark: SparkSession, d: str) -> DataFrame:
    return ranking.with_segments(_profiles(spark, d))


def _scored(spark: SparkSession, d: str) -> DataFrame:
    """Profiles with z-scores and principal scores (no bands)."""
    profiles = _profiles(spark, d)
    model = fit_feature_model(profiles)
    return profiles.transform(with_scaled, model).transform(with_scores, model)


def _clustered(spark: SparkSession, d: str) -> DataFrame:
    table = _scored(spark, d).checkpoint(eager=True)
    return with_clusters(table, fit_kmeans(table))


# ---------------------------------------------------------------- cleaning

def drop_duplicate_lines(spark, tables_dir):
    """Raw lines with exact repeats (all eight columns, NaN as null) removed."""
    return cleaning.drop_duplicate_lines(_lines(spark, tables_dir))


def fill_description(spark, tables_dir):
    """De-duplicated raw lines with a missing description set to the placeholder."""
    return cleaning.fill_description(_lines(spark, tables_dir))


def drop_missing_customer(spark, tables_dir):
    """Raw lines that carry a customer number, repeats kept."""
    return cleaning.drop_missing_customer(_lines(spark, tables_dir))


def parse_invoice_date(spark, tables_dir):
    """Every distinct invoice-date text with the wall-clock time it reads as, or null."""
    return cleaning.parse_invoice_dates(_lines(spark, tables_dir))


def drop_invalid_dates(spark, tables_dir):
    """Raw lines whose invoice date can be read, with the parsed time."""
    return cleaning.drop_invalid_dates(_lines(spark, tables_dir))


def drop_cancellations(spark, tables_dir):
    """Raw lines that are not cancellations (no upper-case C prefix)."""
    return cleaning.drop_cancellations(_lines(spark, tables_dir))


def keep_positive_lines(spark, tables_dir):
    """Raw lines with a positive quantity and a positive unit price."""
    return cleaning.keep_positive_lines(_lines(spark, tables_dir))


def clean_transactions(spark, tables_dir):
    """Fully cleaned lines with line revenue, month, hour and weekend flag."""
    return _clean(spark, tables_dir)


def cleaning_funnel(spark, tables_dir):
    """How many raw lines remain after each cleaning step."""
    return cleaning.cleaning_funnel(_lines(spark, tables_dir))


def rejected_lines(spark, tables_dir):
    """Every raw line cleaning removes, with the first rule it fails (written)."""
    out = scratch_path(spark, "rejected-lines")
    sinks.write_parquet(cleaning.rejected_lines(_lines(spark, tables_dir)), out)
    return spark.read.parquet(out)


def raw_snapshot_csv(spark, tables_dir):
    """The raw lines after a round trip through a headed CSV snapshot."""
    out = scratch_path(spark, "raw-snapshot")
    sinks.write_csv(_lines(spark, tables_dir).select(*cleaning.REQUIRED_COLUMNS), out)
    back = sinks.read_csv_strings(spark, out, cleaning.REQUIRED_COLUMNS)
    text = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in cleaning.REQUIRED_COLUMNS]
    typed = back.select(*text)
    return cleaning.typed_lines(typed)


# ------------------------------------------------------------------ roll-up

def customer_rollup(spark, tables_dir):
    """One behavioural row per customer: the eleven roll-up measures."""
    return rollup.customer_rollup(_clean(spark, tables_dir))


def customer_distinct_counts(spark, tables_dir):
    """Distinct invoices and distinct months of the year per customer."""
    return rollup.customer_distinct_counts(_clean(spark, tables_dir))


def customer_totals(spark, tables_dir):
    """Units and exact spend per customer."""
    return rollup.customer_totals(_clean(spark, tables_dir))


def customer_means(spark, tables_dir):
    """Per-line means of price, quantity, hour and weekend flag per customer."""
    return rollup.customer_means(_clean(spark, tables_dir))


def dominant_country(spark, tables_dir):
    """The country on most of each customer's lines."""
    return rollup.dominant_country(_clean(spark, tables_dir))


def purchase_bounds(spark, tables_dir):
    """First and last purchase time per customer."""
    return rollup.purchase_bounds(_clean(spark, tables_dir))


def reference_date(spark, tables_dir):
    """The latest clean purchase, the point recency is measured from."""
    return rollup.reference_date(_clean(spark, tables_dir))


def customer_lifecycle(spark, tables_dir):
    """Lifespan and recency of each customer in whole days."""
    return _profiles(spark, tables_dir).select(
        "CustomerID", "customer_lifespan_days", "recency_days")


# --------------------------------------------------------------- summaries

def customer_base_summary(spark, tables_dir):
    """Customer count, mean spend and median order count."""
    return summaries.customer_base_summary(customer_rollup(spark, tables_dir))


def country_summary(spark, tables_dir):
    """Customers and revenue per dominant country."""
    return summaries.country_summary(customer_rollup(spark, tables_dir))


def top_countries(spark, tables_dir):
    """The five countries with most customers, revenue breaking ties."""
    return summaries.top_countries(customer_rollup(spark, tables_dir))


def leading_country(spark, tables_dir):
    """The country with the largest customer base, with its revenue."""
    return summaries.leading_country(customer_rollup(spark, tables_dir))


def top_countries_by_customers(spark, tables_dir):
    """The ten countries with most customers, the home market flagged."""
    return summaries.top_countries_by_customers(customer_rollup(spark, tables_dir))


def top_customer_share(spark, tables_dir):
    """Percentage of all spend made by the ten biggest spenders."""
    return summaries.top_customer_share(_profiles(spark, tables_dir))


def spend_segment_summary(spark, tables_dir):
    """Customers and mean spend per spend band."""
    return summaries.spend_segment_summary(_spend_banded(spark, tables_dir))


def highest_spend_segment(spark, tables_dir):
    """The spend band with the highest mean spend."""
    return summaries.highest_spend_segment(_spend_banded(spark, tables_dir))


def frequency_behavior(spark, tables_dir):
    """Rounded mean orders and recency per frequency band."""
    customers = _profiles(spark, tables_dir).select("CustomerID", "order_count", "recency_days")
    banded = ranking.with_quantile_band(customers, "order_count", "frequency_segment",
                                        ranking.FREQUENCY_LABELS)
    return summaries.frequency_behavior(banded)


def rfm_cell_counts(spark, tables_dir):
    """Customers and mean spend per spend / frequency / recency combination."""
    return summaries.rfm_cell_counts(_banded(spark, tables_dir))


def segment_country_mix(spark, tables_dir):
    """Customers and revenue per dominant country and spend band."""
    return summaries.segment_country_mix(_spend_banded(spark, tables_dir))


def monthly_revenue(spark, tables_dir):
    """Lines, invoices, customers and revenue per calendar month."""
    return summaries.monthly_revenue(_clean(spark, tables_dir))


def customer_cohorts(spark, tables_dir):
    """Customers and revenue by month of first purchase and months since."""
    return summaries.customer_cohorts(_clean(spark, tables_dir))


def country_month_revenue(spark, tables_dir):
    """Lines, customers and revenue per country and calendar month."""
    return summaries.country_month_revenue(_clean(spark, tables_dir))


def segment_transitions(spark, tables_dir):
    """Customers per spend band before and after merging the feed's lines."""
    before = ranking.segment_labels(_profiles(spark, tables_dir), "total_spend",
                                    "spend_segment", ranking.SPEND_LABELS)
    merged = refresh.all_lines(_lines(spark, tables_dir), tables.line_feed(spark, tables_dir))
    after = ranking.segment_labels(feature_plan.customer_profiles(merged), "total_spend",
                                   "spend_segment", ranking.SPEND_LABELS)
    return summaries.segment_transitions(before, after)


def hour_weekend_profile(spark, tables_dir):
    """Lines and revenue per hour of day, weekdays and weekends apart."""
    return summaries.hour_weekend_profile(_clean(spark, tables_dir))


# ------------------------------------------------------------------- bands

def _spend_banded(spark, d):
    customers = _profiles(spark, d).select(
        "CustomerID", "total_spend", "order_count", "dominant_country")
    return ranking.with_quantile_band(customers, "total_spend", "spend_segment",
                                      ranking.SPEND_LABELS)


def spend_rank(spark, tables_dir):
    """Each customer's unique rank by total spend."""
    return ranking.spend_rank(_profiles(spark, tables_dir))


def spend_segment(spark, tables_dir):
    """Each customer's spend band (Low, Medium, High)."""
    return ranking.segment_labels(_profiles(spark, tables_dir), "total_spend", "spend_segment",
                                  ranking.SPEND_LABELS)


def frequency_segment(spark, tables_dir):
    """Each customer's order-frequency band (Rare, Regular, Frequent)."""
    return ranking.segment_labels(_profiles(spark, tables_dir), "order_count",
                                  "frequency_segment", ranking.FREQUENCY_LABELS)


def recency_segment(spark, tables_dir):
    """Each customer's recency band (Fresh, Active, Dormant)."""
    return ranking.segment_labels(_profiles(spark, tables_dir), "recency_days",
                                  "recency_segment", ranking.RECENCY_LABELS)


def segment_history(spark, tables_dir):
    """Every customer's three bands as they stood at each month's end."""
    return history.segment_history(_clean(spark, tables_dir))


def net_customer_spend(spark, tables_dir):
    """Each customer's spend with cancellations settled, and both spend bands."""
    return settlement.net_customer_spend(_lines(spark, tables_dir))


def product_pairs(spark, tables_dir):
    """Products often bought together, and how strongly each suggests the other."""
    return baskets.product_pairs(_clean(spark, tables_dir))


def product_sales(spark, tables_dir):
    """Units, revenue, customers and cancellations of each product, with its revenue class."""
    return products.product_sales(_lines(spark, tables_dir))


def recommend_products(spark, tables_dir):
    """Up to five products for each customer that match what they bought."""
    return recommend.recommend_products(_clean(spark, tables_dir))


def repeat_purchase_forecast(spark, tables_dir):
    """Each customer's chance of buying again within 90 days, with a backtest."""
    return forecast.repeat_purchase_forecast(_clean(spark, tables_dir))


# ----------------------------------------------------------- approximations

def approx_median_orders(spark, tables_dir):
    """Median order count from a mergeable quantile summary."""
    return sketches.approx_median(customer_rollup(spark, tables_dir))


def approx_spend_deciles(spark, tables_dir):
    """Spend deciles from a mergeable quantile summary."""
    return sketches.approx_deciles(customer_rollup(spark, tables_dir))


def approx_customers_by_country(spark, tables_dir):
    """Distinct customers per country from HyperLogLog sketches."""
    return sketches.approx_distinct_by(_clean(spark, tables_dir))


# ------------------------------------------------------------ distributions

def spend_histogram(spark, tables_dir):
    """Customers in forty equal-width spend bins, empty bins included."""
    return distributions.spend_histogram(_profiles(spark, tables_dir))


def order_count_box(spark, tables_dir):
    """Box-plot statistics of order count per spend band."""
    return distributions.order_count_box(_spend_banded(spark, tables_dir))


def order_count_outliers(spark, tables_dir):
    """Customers beyond the box-plot whiskers of their spend band."""
    return distributions.order_count_outliers(_spend_banded(spark, tables_dir))


# ---------------------------------------------------------------- reduction

def standardize_features(spark, tables_dir):
    """Population z-scores of the ten behavioural features."""
    return _scored(spark, tables_dir).select("CustomerID", *SCALED_FEATURES)


def pca_loadings(spark, tables_dir):
    """The three leading principal axes of the z-scores, sign-fixed."""
    model = fit_feature_model(_profiles(spark, tables_dir))
    return loadings_frame(spark, model)


def pca_scores(spark, tables_dir):
    """Each customer's three principal scores."""
    return _scored(spark, tables_dir).select("CustomerID", "pca_1", "pca_2", "pca_3")


def pca_explained_variance(spark, tables_dir):
    """Share of variance carried by each of the three components."""
    model = fit_feature_model(_profiles(spark, tables_dir))
    return explained_variance_frame(spark, model)


# --------------------------------------------------------------- clustering

def kmeans_clusters(spark, tables_dir):
    """Each customer's K-Means cluster (best of ten seeds, 0 is largest)."""
    return _clustered(spark, tables_dir).select("CustomerID", "cluster")


def cluster_sizes(spark, tables_dir):
    """Customers per cluster."""
    return summaries.cluster_sizes(_clustered(spark, tables_dir))


def cluster_profiles(spark, tables_dir):
    """Size, centre and mean spend, orders and recency per cluster."""
    return summaries.cluster_profiles(_clustered(spark, tables_dir))


def cluster_count_study(spark, tables_dir):
    """Fit and separation of two to eight clusters of customers."""
    return cluster_quality.cluster_count_study(_scored(spark, tables_dir).checkpoint(eager=True))


def score_feed_customers(spark, tables_dir):
    """Customers on new feed lines, placed by the model fitted on the stored lines."""
    folder = scratch_path(spark, "segmentation-model")
    lines = _lines(spark, tables_dir)
    scoring.save_segmentation_model(lines, folder)
    return scoring.score_touched_customers(scoring.load_segmentation_model(spark, folder), lines,
                                           tables.line_feed(spark, tables_dir))


def segmentation_drift(spark, tables_dir):
    """How far the feed's lines move each customer feature from the stored customer base."""
    merged = refresh.all_lines(_lines(spark, tables_dir), tables.line_feed(spark, tables_dir))
    return drift.feature_drift(_profiles(spark, tables_dir), feature_plan.customer_profiles(merged))


# --------------------------------------------------------- end-to-end jobs

def customer_features(spark, tables_dir):
    """The 28-column customer table (written as CSV with the model figures)."""
    out = scratch_path(spark, "customer-features")
    return segmentation.run_customer_features(_lines(spark, tables_dir), out).customers


def segment_customers(spark, tables_dir):
    """The clustered customer table, with every output of the chain written."""
    out = scratch_path(spark, "segmentation")
    return segmentation.run_segmentation(_lines(spark, tables_dir), out).clustered


def insight_reports(spark, tables_dir):
    """The three insight reports as numbered lines (also written as text)."""
    out = scratch_path(spark, "insights")
    customers = segmentation.run_customer_features(_lines(spark, tables_dir), out).customers
    return segmentation.write_insight_reports(customers, out)


def cluster_report(spark, tables_dir):
    """The chain's cluster report (written as ``clusters.txt``), as lines."""
    out = scratch_path(spark, "cluster-report")
    clustered = segmentation.run_segmentation(_lines(spark, tables_dir), out).clustered
    return reports.cluster_report_lines(clustered)


# ------------------------------------------------------------ landed files

def _landing(spark, d):
    return tables.landing_files(spark, d)


def read_dataset(spark, tables_dir):
    """The reader each landed file's extension selects, or an error."""
    return landing.read_dataset(_landing(spark, tables_dir))


def scan_csv(spark, tables_dir):
    """Typed rows of every landed CSV file."""
    return landing.scan_reader(_landing(spark, tables_dir), "csv")


def scan_tsv(spark, tables_dir):
    """Typed rows of every landed TSV file."""
    return landing.scan_reader(_landing(spark, tables_dir), "tsv")


def scan_json(spark, tables_dir):
    """Typed rows of every landed JSON file, either layout."""
    return landing.scan_reader(_landing(spark, tables_dir), "json")


def scan_xlsx(spark, tables_dir):
    """Typed rows of the first sheet of every landed workbook."""
    return landing.scan_reader(_landing(spark, tables_dir), "excel")


def zip_select_member(spark, tables_dir):
    """The member each landed archive would load, and how many qualified."""
    return landing.zip_select_member(_landing(spark, tables_dir))


def scan_zip(spark, tables_dir):
    """Typed rows of each archive's chosen member.

    Archives that load nothing (no supported member, an unreadable member)
    are written to a report with the reason.
    """
    checkpoint_dir(spark)
    decoded = landing.decode_archives(_landing(spark, tables_dir)).checkpoint(eager=True)
    sinks.write_parquet(landing.rejected_files(decoded),
                        scratch_path(spark, "archives-without-rows"))
    return landing.archive_rows(decoded)


def dataset_profile(spark, tables_dir):
    """Rows and header width of every source that decodes."""
    return landing.dataset_profile(landing.decode_landing_files(_landing(spark, tables_dir)))


def require_columns(spark, tables_dir):
    """Sources lacking required column names, with the names missing."""
    return landing.require_columns_report(
        landing.decode_landing_files(_landing(spark, tables_dir)))


def rejected_files(spark, tables_dir):
    """Landed files that load nothing, with the reason."""
    return landing.rejected_files(landing.decode_landing_files(_landing(spark, tables_dir)))


def ingest_landing_files(spark, tables_dir):
    """All loadable landed rows with provenance (outputs written)."""
    out = scratch_path(spark, "ingest")
    return run_ingest(_landing(spark, tables_dir), out).lines


def segment_landing_files(spark, tables_dir):
    """Clustered customers of all landed files together, every output written."""
    out = scratch_path(spark, "landing-segmentation")
    return segmentation.run_landing_segmentation(_landing(spark, tables_dir), out).clustered


# ---------------------------------------------------------------- streaming

def _run_feed(spark, tables_dir, outputs=()) -> feed_stream.FeedTables:
    store = feed_stream.FeedTables(scratch_path(spark, "feed"))
    stream = feed_stream.read_feed_stream(spark, tables.table_glob(tables_dir, "line_feed"))
    feed_stream.start_feed_job(stream, store, outputs).awaitTermination()
    return store


def stream_dedup_deliveries(spark, tables_dir):
    """First delivery of each distinct feed line, from the stream."""
    return feed_stream.deduplicated(spark, _run_feed(spark, tables_dir))


def stream_clean_lines(spark, tables_dir):
    """Cleaned first deliveries of the feed, from the stream."""
    return feed_stream.clean_lines(spark, _run_feed(spark, tables_dir))


def stream_country_revenue(spark, tables_dir):
    """Running lines and revenue per country over the clean feed."""
    return feed_stream.country_revenue(spark, _run_feed(spark, tables_dir, ("country",)))


def stream_hourly_revenue(spark, tables_dir):
    """Revenue per invoice hour, lines at most 48 hours late."""
    return feed_stream.hourly_revenue(spark, _run_feed(spark, tables_dir, ("hourly",)))


def stream_customer_rollup(spark, tables_dir):
    """The live per-customer roll-up kept by the stream."""
    store = feed_stream.FeedTables(scratch_path(spark, "feed-rollup"))
    stream = feed_stream.read_feed_stream(spark, tables.table_glob(tables_dir, "line_feed"))
    feed_stream.start_rollup_job(stream, store).awaitTermination()
    return feed_stream.customer_rollup_table(spark, store)


def stream_monthly_revenue(spark, tables_dir):
    """Lines, invoices, customers and revenue per month, kept by the stream."""
    store = feed_stream.FeedTables(scratch_path(spark, "feed-monthly"))
    stream = feed_stream.read_feed_stream(spark, tables.table_glob(tables_dir, "line_feed"))
    feed_stream.start_monthly_job(stream, store).awaitTermination()
    return feed_stream.monthly_revenue_table(spark, store)


def late_line_quarantine(spark, tables_dir):
    """Feed deliveries arriving more than 48 hours after their hour closed."""
    store = feed_stream.FeedTables(scratch_path(spark, "late"))
    stream = feed_stream.read_feed_stream(spark, tables.table_glob(tables_dir, "line_feed"))
    feed_stream.start_late_quarantine(stream, store).awaitTermination()
    return feed_stream.late_lines(spark, store)


def stream_landing_ingest(spark, tables_dir):
    """Landed rows loaded file by file as files arrive, each once."""
    root = scratch_path(spark, "landing-stream")
    stream = landing_stream.read_landing_table_stream(
        spark, tables.table_glob(tables_dir, "landing_files"))
    landing_stream.start_landing_ingest(stream, root).awaitTermination()
    return landing_stream.raw_lines(spark, root)


# ------------------------------------------------------------------ merges

def upsert_customer_rollup(spark, tables_dir):
    """The stored roll-up after merging the feed's lines by customer."""
    lines = _lines(spark, tables_dir)
    store = rollup_store.create_rollup_store(lines, scratch_path(spark, "rollup-store"))
    return rollup_store.merge_new_lines(store, lines, tables.line_feed(spark, tables_dir),
                                        scratch_path(spark, "rollup-store")).customers()


def refresh_customer_features(spark, tables_dir):
    """The customer table rebuilt over stored and feed lines together."""
    out = scratch_path(spark, "refreshed-features")
    table = refresh.refresh_features(_lines(spark, tables_dir), tables.line_feed(spark, tables_dir))
    sinks.write_parquet(table, out)
    return spark.read.parquet(out)
