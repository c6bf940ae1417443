"""The report of repeated lines against a plain count and its SQL."""

import os
from collections import Counter

import duckdb
import pytest

from basketry.llm import jobs
from basketry.llm.line_report import REPEATED_LINE_REPORT_SQL, repeated_line_report


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_equals_sql(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS FROM '{os.path.join(tables_dir, 'documents.parquet')}'")
    wanted = con.execute(REPEATED_LINE_REPORT_SQL).fetchall()
    got = [tuple(r) for r in jobs.repeated_line_report(spark, tables_dir).collect()]
    assert wanted and sorted(got) == sorted(wanted)


def test_line_ends_and_blank_lines(spark):
    texts = ["a\r\nb\n a\n  \n", "a\r\n\n  \nb", "a\rb\na\rb\r\na ", None, "", "A\nb\r"]
    docs = spark.createDataFrame(list(enumerate(texts)), "line long, text string")
    got = {r["line"]: tuple(r)[1:] for r in repeated_line_report(docs).collect()}
    assert got == {"a": (2, 2, 1), "b": (2, 2, 1), "a\rb": (2, 1, 1)}
    many = docs.limit(1).unionByName(docs)
    ranks = Counter(r["rank"] for r in repeated_line_report(many).collect())
    assert ranks == {1: 2, 3: 2}
    assert repeated_line_report(docs.limit(0)).count() == 0
