"""Which lines repeat over a corpus, to find boilerplate worth a rule of its own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.running import with_totals_before
from basketry.session import checkpoint_dir


def _counted(lines: Column) -> Column:
    """Each line of a sorted array with whether it is the first of its kind."""
    return F.transform(lines, lambda line, i: F.struct(
        line.alias("line"), ((i == 0) | (F.get(lines, i - 1) != line)).cast("bigint").alias("first")))


def repeated_line_report(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Lines that occur at least twice, with how often and in how many documents.

    Lines end at a line feed, with or without a carriage return before it, and are
    equal only if every character is.  Lines of white space are left out.
    ``rank`` is one more than the number of lines that occur more often.  Null
    and empty texts have no lines; other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    lines = F.filter(F.split(F.col(text_column).cast("string"), r"\r?\n"),
                     lambda line: line.rlike(r"[^\p{IsWhite_Space}]"))
    # Through a one-element array, so that the lines are sorted once per text.
    each = F.transform(F.array(F.sort_array(lines)), _counted)[0]
    repeated = (docs.select(F.inline(each)).groupBy("line").agg(
        F.count(F.lit(1)).alias("occurrences"), F.sum("first").alias("documents"))
        .filter("occurrences > 1").checkpoint(eager=True))
    # Few different counts stand for many lines.
    counts = repeated.groupBy("occurrences").agg(F.count(F.lit(1)).alias("lines"))
    ranks = with_totals_before(counts, [F.col("occurrences").desc()], ["lines"]).select(
        "occurrences", (F.col("lines_before") + 1).alias("rank"))
    return repeated.join(ranks, "occurrences").select("line", "occurrences", "documents", "rank")


# ------------------------------------------------------- reference SQL
# DuckDB SQL stating the report (view ``documents``).

REPEATED_LINE_REPORT_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(replace(text, chr(13) || chr(10), chr(10)), chr(10))) AS line
  FROM documents),
counted AS (
  SELECT line, COUNT(*) AS occurrences, COUNT(DISTINCT doc_id) AS documents FROM lines
  WHERE regexp_matches(line, '[^\t\n\v\f\r \x{85}\p{Z}]') GROUP BY line HAVING COUNT(*) > 1)
SELECT *, rank() OVER (ORDER BY occurrences DESC) AS rank FROM counted"""
