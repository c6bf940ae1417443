"""Finding benchmark passages in training documents despite substituted words.

Matching runs of consecutive words misses a passage as soon as a few words
are replaced.  Spaced seeds look at fixed positions of a window and ignore
the others, so a seed still matches when the substituted words fall on
ignored positions.  A match only proposes an alignment of document and
passage; the words around it are then compared one by one.

The benchmark's seeds are broadcast after they have been counted; beyond the
limit the same join shuffles.  Only documents with a proposed alignment are
compared: their ids, counted as well, pick them out where they are stored, so
the texts of all others are never shuffled.

In a short item the substituted words may hit every seed.  Items below the
compared window are therefore also met on whole runs of words, short enough for
one of them to be free of the substitutions that are allowed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.session import scratch_path


@dataclass(frozen=True)
class SeedSettings:
    """Seeds and what counts as an overlap."""

    #: A 1 is a position that must match, a 0 one that may differ; equal lengths.
    masks: tuple[str, ...] = ("11010011", "10111001")
    #: Words of the window compared around a hit; shorter items are compared whole.
    overlap_words: int = 13
    #: Share of the window's words that must agree, in per cent.
    percent: int = 80
    #: Items with fewer words occur by chance in ordinary texts and are not searched.
    least_item_words: int = 4
    #: Seeds and document ids are broadcast up to this number (about 32 bytes each).
    max_broadcast_rows: int = 1_000_000

    @property
    def span(self) -> int:
        return len(self.masks[0])

    def run_words(self, item_words: int) -> int:
        """Length of the runs a short item is cut into, of which every copy keeps one.

        Items shorter than a seed must occur unchanged, so they are one run.
        """
        changed = item_words * (100 - self.percent) // 100 if item_words >= self.span else 0
        return item_words // (changed + 1)


def words_of(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))),
                                  r"[^\p{L}\p{N}]+"), "")


def _seeds(df: DataFrame, masks: tuple[str, ...], *keep: str) -> DataFrame:
    """Every seed of every window: the kept columns, ``at`` (first word) and ``seed``."""
    def hashed(words: Column, at: Column, mask: str) -> Column:
        return F.xxhash64(F.lit(mask), *(
            F.get(words, at + k) for k, used in enumerate(mask) if used == "1"))

    windows = F.size("words") - len(masks[0]) + 1
    positions = F.when(windows > 0, F.sequence(F.lit(0), windows - 1))
    hashes = F.concat(*(F.transform(positions, lambda i: hashed(F.col("words"), i, mask))
                        for mask in masks))
    return (df.select(*keep, windows.alias("windows"), hashes.alias("seeds"))
            # The outer form: else Spark works out the array twice, to drop empty ones first.
            .select(*keep, "windows", F.posexplode_outer("seeds").alias("place", "seed"))
            .filter("seed IS NOT NULL")
            .select(*keep, F.expr("place % windows").alias("at"), "seed"))


def _agreement(words: Column, passage: Column, shift: Column, settings: SeedSettings) -> Column:
    """Best share, in per cent, of equal words in any window of an aligned passage."""
    equal = F.transform(passage, lambda w, i: F.coalesce(
        F.get(words, i + shift) == w, F.lit(False)).cast("int"))
    length = F.least(F.size(passage), F.lit(settings.overlap_words))

    def best(flags: Column) -> Column:
        sums = F.transform(F.sequence(F.lit(0), F.size(passage) - length), lambda s: F.aggregate(
            F.slice(flags, s + 1, length), F.lit(0), lambda n, x: n + x))
        return F.array_max(sums) * 100 / length

    return F.transform(F.array(equal), best)[0]


def _lookup(rows: DataFrame, settings: SeedSettings) -> DataFrame:
    """A small table marked for broadcast once its rows have been counted."""
    return F.broadcast(rows) if rows.count() <= settings.max_broadcast_rows else rows


def _alignments(texts: DataFrame, items: DataFrame, masks: tuple[str, ...], settings: SeedSettings,
                step: int = 1) -> DataFrame:
    """``id, item, shift`` wherever a text meets a seed of an item (every ``step`` words of it)."""
    wanted = _lookup(_seeds(items, masks, "item").filter(F.col("at") % step == 0).select(
        "item", F.col("at").alias("item_at"), "seed").distinct(), settings)
    return _seeds(texts, masks, "id").join(wanted, "seed").select(
        "id", "item", (F.col("at") - F.col("item_at")).alias("shift"))


def find_benchmark_overlaps(docs: DataFrame, benchmark: DataFrame,
                            settings: SeedSettings = SeedSettings(),
                            id_column: str = "doc_id", text_column: str = "text",
                            item_id_column: str = "item_id", item_text_column: str = "text",
                            ) -> DataFrame:
    """Which benchmark items each document contains.

    One row per input document: the id; ``items``, the sorted ids of benchmark
    items found (empty for clean documents); ``agreement``, the highest share of
    equal words in per cent, null when nothing was found; ``contaminated``.

    Items with fewer words than a seed count only where they occur unchanged;
    those below ``least_item_words`` and null texts are not searched.  Documents repeated under one id share
    their findings; a null id is never reported.  Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), words_of(F.col(text_column)).alias("words"))
    items = benchmark.select(F.col(item_id_column).alias("item"),
                             words_of(F.col(item_text_column)).alias("words"))
    named = texts.filter("id IS NOT NULL")
    met = _alignments(named, items, settings.masks, settings)
    # One pass per length of short items, if the benchmark has any.
    lengths = items.select(F.size("words").alias("n")).distinct().filter(
        F.col("n").between(settings.least_item_words, settings.overlap_words - 1)).collect()
    for n in sorted(r["n"] for r in lengths):
        run = settings.run_words(n)
        met = met.unionByName(_alignments(named, items.filter(F.size("words") == n), ("1" * run,),
                                          settings, step=run))
    path = scratch_path(spark, "alignments")
    met.distinct().write.parquet(path)
    alignments = spark.read.parquet(path)
    proposed_ids = _lookup(alignments.select("id").distinct(), settings)
    alignments = alignments.join(
        items.select("item", F.col("words").alias("passage")), "item")
    proposed = alignments.groupBy("id").agg(
        F.collect_list(F.struct("item", "shift", "passage")).alias("alignments"))
    agreeing = F.filter(F.transform("alignments", lambda a: F.struct(
        a["item"].alias("item"), _agreement(F.col("words"), a["passage"], a["shift"], settings)
        .alias("agreement"))), lambda a: a["agreement"] >= settings.percent)
    confirmed = (
        texts.join(proposed_ids, "id", "left_semi").join(proposed, "id")
        .select("id", F.explode_outer(agreeing).alias("found"))
        .filter("found IS NOT NULL")
        .groupBy("id").agg(F.array_sort(F.collect_set("found.item")).alias("items"),
                           F.max("found.agreement").alias("agreement")))
    found_path = scratch_path(spark, "overlaps")
    confirmed.write.parquet(found_path)
    confirmed = _lookup(spark.read.parquet(found_path), settings)
    item_type = benchmark.schema[item_id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id")).join(confirmed, "id", "left")
            .select(F.col("id").alias(id_column),
                    F.coalesce("items", F.array().cast(f"array<{item_type}>")).alias("items"),
                    "agreement", F.col("items").isNotNull().alias("contaminated")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame,
                      settings: SeedSettings = SeedSettings(), id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """The documents that contain no benchmark item; all columns stay."""
    found = find_benchmark_overlaps(docs, benchmark, settings, id_column, text_column)
    hit = _lookup(found.filter("contaminated").select(id_column).distinct(), settings)
    return docs.join(hit, id_column, "left_anti").select(docs.columns)
