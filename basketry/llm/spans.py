"""Positions of pattern matches in texts, with built-in column functions only.

A span is a struct ``(start, end, text, before, after)``: half-open character
positions, the matched text and the text between it and its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def running_totals(values: Column) -> Column:
    """Prefix sums of an array of longs.

    Appending to an array copies it, so one long fold takes quadratic time.
    Folding blocks of about the square root of the length, and then the
    blocks' totals, keeps very long arrays affordable.
    """
    step = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(values)))).cast("int")
    none = F.array().cast("array<bigint>")

    def fold(numbers: Column) -> Column:
        return F.aggregate(numbers, none, lambda done, x: F.array_append(
            done, F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)) + x))

    first = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / step).cast("int"))
    blocks = F.transform(first, lambda b: fold(F.slice(values, b * step + 1, step)))

    def shifted(sums: Column) -> Column:
        ends = fold(F.transform(sums, lambda s: F.element_at(s, -1)))
        before = F.concat(F.array(F.lit(0).cast("bigint")), ends)
        return F.flatten(F.zip_with(sums, F.slice(before, 1, F.size(sums)), lambda s, offset:
                                    F.transform(s, lambda x: x + offset)))

    # Bound once as a lambda variable, or every mention would fold the blocks again.
    return F.when(F.size(values) > 0, F.flatten(F.transform(F.array(blocks), shifted))).otherwise(none)


def with_spans(df: DataFrame, text: str, patterns: dict[str, str]) -> DataFrame:
    """Add, per entry of ``patterns``, a column of its leftmost non-overlapping matches.

    Patterns must not match the empty string.  Texts without a match get an
    empty array.
    """
    df = df.withColumns({f"_{name}_found": F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
                         for name, pattern in patterns.items()})
    df = df.withColumns({
        f"_{name}_gaps": F.when(F.size(f"_{name}_found") > 0, F.split(text, pattern, -1))
        for name, pattern in patterns.items()})
    df = df.withColumns({
        f"_{name}_ends": F.when(F.size(f"_{name}_found") > 0, running_totals(F.zip_with(
            f"_{name}_found", F.slice(f"_{name}_gaps", 1, F.size(f"_{name}_found")),
            lambda found, gap: (F.length(found) + F.length(gap)).cast("bigint"))))
        for name in patterns})
    return df.withColumns({name: _positioned(name) for name in patterns}).drop(
        *(f"_{name}_{part}" for name in patterns for part in ("found", "gaps", "ends")))


def _positioned(name: str) -> Column:
    ends, gaps = F.col(f"_{name}_ends"), F.col(f"_{name}_gaps")
    return F.transform(f"_{name}_found", lambda found, i: F.struct(
        (F.get(ends, i) - F.length(found)).alias("start"), F.get(ends, i).alias("end"),
        found.alias("text"), F.get(gaps, i).alias("before"), F.get(gaps, i + 1).alias("after")))


def labelled(spans: Column, kind: str, place: int) -> Column:
    """Spans as ``(start, place, end, kind)``; ``place`` orders the kinds."""
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(place).alias("place"), s["end"].alias("end"),
        F.lit(kind).alias("kind")))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of labelled spans in their present order, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")
