"""Hot keys: one customer, one invoice or one repeated line holding a third of the rows."""

import pytest
from pyspark.sql import functions as F

from basketry import jobs, tables
from basketry.operators import cleaning, rollup, summaries
from tests.compare import differences, duckdb_frame


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")


def _exchange_children(plan: str) -> list[str]:
    """The operator directly below each hash exchange in a simple plan."""
    lines = plan.splitlines()
    out = []
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line and i + 1 < len(lines):
            out.append(lines[i + 1].strip())
    return out


@pytest.mark.parametrize("name", ["customer_rollup", "clean_transactions", "cleaning_funnel",
                                  "monthly_revenue", "country_month_revenue"])
def test_every_shuffle_follows_a_partial_aggregate(spark, small_dir, name):
    children = _exchange_children(_plan(getattr(jobs, name)(spark, small_dir)))
    assert children
    for child in children:
        assert "Aggregate" in child and ("partial_" in child or "merge_" in child or
                                         "functions=[]" in child), child


@pytest.fixture(scope="module")
def skewed_dir(spark, small_dir, tmp_path_factory):
    """The small table plus a hot customer, a hot invoice and a hot repeated line."""
    base = tables.invoice_lines(spark, small_dir)
    n = base.count()
    hot = base.filter("CustomerID IS NOT NULL").limit(1)
    ids = F.explode(F.sequence(F.lit(1), F.lit(n // 2))).alias("id")
    copies = hot.select("*", ids).select(*base.columns)
    varied = (hot.select("*", ids)
              .selectExpr("InvoiceNo", "CAST(id AS STRING) AS StockCode", "Description",
                          "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"))
    out = str(tmp_path_factory.mktemp("skewed"))
    base.unionByName(copies).unionByName(varied).write.parquet(f"{out}/invoice_lines.parquet")
    return out


@pytest.mark.parametrize("name", ["customer_rollup", "clean_transactions", "rejected_lines",
                                  "monthly_revenue"])
def test_hot_keys_give_exact_results(spark, skewed_dir, name):
    sql = {"customer_rollup": rollup.CUSTOMER_ROLLUP_SQL,
           "clean_transactions": cleaning.CLEAN_TRANSACTIONS_SQL,
           "rejected_lines": cleaning.REJECTED_LINES_SQL,
           "monthly_revenue": summaries.MONTHLY_REVENUE_SQL}[name]
    df = getattr(jobs, name)(spark, skewed_dir)
    assert differences(df, duckdb_frame(skewed_dir, sql)) == []
