"""The text reports, as tables of numbered lines.

Three insight reports (customer base, country concentration, segment
behaviour) and the clustering summary.  Each line is built with
``format_string`` from small aggregates; numbers are rounded half-to-even
before formatting (``%.2f`` alone would round an exact half up).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions import round_half_even
from basketry.operators import summaries
from basketry.operators.ranking import BANDED_CTE

def _money(c: Column | str) -> Column:
    return F.format_string("%.2f", round_half_even(c, 2))


def _fixed_lines(df: DataFrame, report: int, lines: list[tuple[int, Column]]) -> DataFrame:
    structs = [F.struct(F.lit(report).alias("report"), F.lit(no).alias("line_no"),
                        text.alias("line")) for no, text in lines]
    return df.select(F.inline(F.array(*structs)))


def insight_report_lines(customers: DataFrame, top_k: int = 10, countries_k: int = 5) -> DataFrame:
    """All lines of the three insight reports: ``(report, line_no, line)``."""
    share = summaries.top_customer_share(customers, top_k).scalar()
    base = summaries.customer_base_summary(customers).withColumn("top_share", share)
    report1 = _fixed_lines(base, 1, [
        (1, F.lit("Customer base summary")),
        (2, F.format_string("- Total customers after preprocessing: %d", "customers")),
        (3, F.concat(F.lit("- Average customer spend: "), _money("avg_spend"))),
        (4, F.format_string("- Median number of orders per customer: %.0f",
                            round_half_even("median_orders", 0))),
        (5, F.concat(F.lit(f"- Top {top_k} customers contribute "),
                     _money("top_share"), F.lit("% of total spend."))),
    ])

    top = summaries.top_countries(customers, countries_k)
    lead = top.filter(F.col("pos") == 1)
    report2_head = _fixed_lines(lead, 2, [
        (2, F.format_string("- The largest customer base comes from %s.", "dominant_country")),
        (3, F.format_string("- Customers in this country: %d", "customers")),
        (4, F.concat(F.lit("- Revenue generated by this country: "), _money("revenue"))),
    ])
    one = customers.sparkSession.range(1)
    report2_fixed = _fixed_lines(one, 2, [
        (1, F.lit("Country concentration")), (5, F.lit("")),
        (6, F.lit(f"Top {countries_k} countries by customer count and revenue:"))])
    report2_rows = top.select(
        F.lit(2).alias("report"), (F.col("pos") + 6).cast("int").alias("line_no"),
        F.format_string("%s: %d customers, revenue %s", F.col("dominant_country"),
                        F.col("customers"), _money("revenue")).alias("line"))

    highest = summaries.highest_spend_segment(customers)
    report3_head = _fixed_lines(highest, 3, [
        (2, F.format_string("- The highest-value spend segment is: %s.", "spend_segment"))])
    report3_fixed = _fixed_lines(one, 3, [
        (1, F.lit("Segment behavior")), (3, F.lit("")),
        (4, F.lit("Average order behavior by frequency segment:"))])
    behaviour = summaries.frequency_behavior(customers)
    report3_rows = behaviour.select(
        F.lit(3).alias("report"), (F.col("pos") + 4).cast("int").alias("line_no"),
        F.format_string("%s: avg_orders %s, avg_recency %s", F.col("frequency_segment"),
                        F.format_string("%.2f", "avg_orders"),
                        F.format_string("%.2f", "avg_recency")).alias("line"))

    parts = [report1, report2_fixed, report2_head, report2_rows, report3_fixed, report3_head,
             report3_rows]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("report").cast("int"), F.col("line_no").cast("int"), "line")


def cluster_report_lines(clustered: DataFrame, k: int = 3) -> DataFrame:
    """Title line, then ``Cluster i: n customers`` in label order."""
    sizes = summaries.cluster_sizes(clustered)
    title = clustered.sparkSession.range(1).select(
        F.lit(1).alias("line_no"), F.lit(f"K-Means clustering summary (k={k})").alias("line"))
    rows = sizes.select((F.col("cluster") + 2).cast("int").alias("line_no"),
                        F.format_string("Cluster %d: %d customers", "cluster", "customers")
                        .alias("line"))
    return title.unionByName(rows).select(F.col("line_no").cast("int"), "line")


# ------------------------------------------------------- reference SQL
# DuckDB SQL stating the report lines (view ``invoice_lines``).

INSIGHT_REPORTS_SQL = "WITH " + BANDED_CTE + """,
base AS (
  SELECT COUNT(*) AS n, AVG(total_spend) AS avg_spend, median(order_count) AS med,
         SUM(CAST(total_spend AS DECIMAL(38,6))) AS total FROM banded),
top10 AS (
  SELECT SUM(CAST(total_spend AS DECIMAL(38,6))) AS top FROM
    (SELECT total_spend FROM banded ORDER BY total_spend DESC, CustomerID LIMIT 10)),
countries AS (
  SELECT dominant_country, COUNT(*) AS customers,
         CAST(SUM(CAST(total_spend AS DECIMAL(38,6))) AS DOUBLE) AS revenue
  FROM banded WHERE dominant_country IS NOT NULL GROUP BY 1),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY customers DESC, revenue DESC, dominant_country) AS pos
  FROM countries),
segments AS (
  SELECT spend_segment, AVG(total_spend) AS avg_spend FROM banded GROUP BY 1
  ORDER BY avg_spend DESC, spend_segment LIMIT 1),
behaviour AS (
  SELECT row_number() OVER (ORDER BY frequency_segment) AS pos, frequency_segment,
         round_even(AVG(order_count), 2) AS o, round_even(AVG(recency_days), 2) AS r
  FROM banded GROUP BY frequency_segment),
lines AS (
  SELECT 1 AS report, 1 AS line_no, 'Customer base summary' AS line
  UNION ALL SELECT 1, 2, printf('- Total customers after preprocessing: %d', n) FROM base
  UNION ALL SELECT 1, 3, printf('- Average customer spend: %.2f', round_even(avg_spend, 2))
    FROM base
  UNION ALL SELECT 1, 4, printf('- Median number of orders per customer: %.0f',
                                round_even(med, 0)) FROM base
  UNION ALL SELECT 1, 5, printf('- Top 10 customers contribute %.2f%% of total spend.',
    round_even(CAST(top AS DOUBLE) * 100.0 / CAST(total AS DOUBLE), 2)) FROM base, top10
  UNION ALL SELECT 2, 1, 'Country concentration'
  UNION ALL SELECT 2, 2, printf('- The largest customer base comes from %s.', dominant_country)
    FROM ranked WHERE pos = 1
  UNION ALL SELECT 2, 3, printf('- Customers in this country: %d', customers)
    FROM ranked WHERE pos = 1
  UNION ALL SELECT 2, 4, printf('- Revenue generated by this country: %.2f',
                                round_even(revenue, 2)) FROM ranked WHERE pos = 1
  UNION ALL SELECT 2, 5, ''
  UNION ALL SELECT 2, 6, 'Top 5 countries by customer count and revenue:'
  UNION ALL SELECT 2, 6 + pos, printf('%s: %d customers, revenue %.2f', dominant_country,
                                      customers, round_even(revenue, 2))
    FROM ranked WHERE pos <= 5
  UNION ALL SELECT 3, 1, 'Segment behavior'
  UNION ALL SELECT 3, 2, printf('- The highest-value spend segment is: %s.', spend_segment)
    FROM segments
  UNION ALL SELECT 3, 3, ''
  UNION ALL SELECT 3, 4, 'Average order behavior by frequency segment:'
  UNION ALL SELECT 3, 4 + pos, printf('%s: avg_orders %.2f, avg_recency %.2f',
                                      frequency_segment, o, r) FROM behaviour)
SELECT CAST(report AS INT) AS report, CAST(line_no AS INT) AS line_no, line FROM lines"""
