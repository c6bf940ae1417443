"""Removing lines that repeat an earlier line, word for word or nearly.

An exact set-similarity join over the lines of all documents.  A line is the
set of its words, and two lines match when their Jaccard similarity reaches
the wanted value.  Comparing all lines is out of the question; these filters
never lose a match:

* prefix: every line's words are put in one common order, from rare to
  frequent.  Matching lines differ in so few words that somewhere near the
  front two neighbouring words are the same in both.  Lines meet on such
  pairs of rare words, which few other lines have;
* length: the sizes say how many words may differ;
* bits: every word of a line flips one of 128 bits.  Bits that differ mean
  words that differ, and a match allows only few of those.

Where lines meet, each is first compared with the one that meets most others,
which in a group of variants is the text they were made from.  So thousands of
variants of one line do not form all their pairs.  Lines which that leaves
unconnected are then compared with all others they meet, which makes the
groups complete.

A line goes only if a line before it matches.  Most comparisons have shown that
already; a grouped line without such a match is compared with the first line of
its group and then with all earlier ones it meets, and stays if none matches.

Everything is built-in column functions.  Texts never move: what is shuffled
are hashes of the rare word pairs of each distinct line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.components import add_links, connected_components
from basketry.session import scratch_path, temporary_scratch

#: Words are counted in so many hash buckets to order them by rarity.
FREQUENCY_BUCKETS = 1 << 14

#: Key tables are broadcast up to this number of rows; beyond it the same joins shuffle.
MAX_BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class LineSettings:
    """Which lines are compared and when they match."""

    #: Lines with fewer distinct words are left alone; blank lines have none.
    min_words: int = 1
    #: Jaccard similarity in per cent, over 50.
    percent: int = 80


def _lines(docs: DataFrame) -> DataFrame:
    """``id, line_no, key, line`` of every line; equal keys mean equal lines up to case."""
    # The outer form: else Spark works out the array twice, to drop empty ones first.
    return (docs.select("id", F.posexplode_outer(F.split(F.lower("content"), "\n", -1))
                        .alias("line_no", "line"))
            .select("id", "line_no", F.xxhash64("line").alias("key"), "line"))


def _words() -> Column:
    return F.array_remove(F.split("line", " "), "")


def _written(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _lookup(keys: DataFrame) -> DataFrame:
    """A written key table, marked for broadcast if it is small."""
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def _frequency_classes(lines: DataFrame) -> Column:
    """The logarithm of each bucket's word count over all lines, as one constant array."""
    counts = (lines.select(F.explode_outer(F.split("line", " ")).alias("word"))
              .groupBy(F.pmod(F.xxhash64("word"), F.lit(FREQUENCY_BUCKETS)).alias("bucket"))
              .count().collect())  # at most one row per bucket
    classes = ["0"] * FREQUENCY_BUCKETS
    for bucket, n in counts:
        classes[bucket] = str(n.bit_length())
    return F.split(F.lit(",".join(classes)), ",").cast("array<bigint>")


def _needed(n: Column, m: Column, settings: LineSettings) -> Column:
    """Words that lines of ``n`` and ``m`` distinct words must share to match."""
    return F.ceil((n + m) * settings.percent / (100 + settings.percent))


def _possible(a: str, b: str, settings: LineSettings) -> Column:
    """Whether the sizes and bits of two lines (struct columns) leave a match possible."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    differing = sum(F.bit_count(F.col(f"{a}.{half}").bitwiseXOR(F.col(f"{b}.{half}")))
                    for half in ("bits", "more_bits"))
    needed = _needed(n, m, settings)
    return (F.least(n, m) >= needed) & (differing <= n + m - 2 * needed)


def _signed(lines: DataFrame, settings: LineSettings) -> DataFrame:
    """``id, line_no, key, n, bits, more_bits, rarest`` of every line with enough words.

    ``n`` counts the distinct words; ``rarest`` holds those in which a matching
    line must have two neighbours in common.  With ``x`` words of its own and
    ``y`` of the other line's before the first common neighbours, these start
    at place ``2x + y`` at the latest, which is largest if ``y`` is 0.
    """
    classes = _frequency_classes(lines)
    # The frequency class in front makes plain sorting order words by rarity.
    ordered = F.transform(F.transform(_words(), lambda w: F.xxhash64(w)), lambda h: F.shiftleft(
        F.get(classes, F.pmod(h, F.lit(FREQUENCY_BUCKETS)).cast("int")), 52)
        .bitwiseOR(F.shiftrightunsigned(h, 12)))

    def bits(half: int) -> Column:
        """64 of the bits; the seventh bit of a word's hash says which half it flips."""
        return F.aggregate("words", F.lit(0).cast("bigint"), lambda done, w: done.bitwiseXOR(
            F.call_function("shiftleft", F.shiftright(w, 6).bitwiseAND(F.lit(1)).bitwiseXOR(F.lit(half)),
                            w.bitwiseAND(F.lit(63)).cast("int"))))

    last = F.floor(F.col("n") * (200 - 2 * settings.percent) / 100).cast("int")
    signed = _written(
        lines.select("id", "line_no", "key", (~F.col("line").rlike(r"\S")).alias("blank"),
                     F.sort_array(F.array_distinct(ordered)).alias("words"))
        .withColumn("n", F.when(F.col("blank"), 0).otherwise(F.size("words")))
        .select("id", "line_no", "key", "n", bits(0).alias("bits"), bits(1).alias("more_bits"),
                F.slice("words", F.lit(1), last + 2).alias("rarest")), "line-signs")
    # Filtering before the write would make Spark build the word arrays twice.
    return signed.filter(F.col("n") >= settings.min_words)


def _meetings(signed: DataFrame, settings: LineSettings) -> DataFrame:
    """``pair, line, centre`` where distinct lines meet on a pair of neighbouring rare words.

    Lines so short that one more word is too much of a difference only match
    lines of the same words, so they meet on all their rare words at once.
    Both lines are ``(key, n, bits, more_bits)``; of those that share the pair, the
    centre is the one that meets most lines on all its pairs together.
    """
    distinct = signed.groupBy("key").agg(F.first("rarest").alias("rarest"), F.first("n").alias("n"))
    width = F.greatest(F.size("rarest") - 1, F.lit(0))
    neighbours = F.zip_with(F.slice("rarest", F.lit(1), width), F.slice("rarest", F.lit(2), width),
                            lambda one, following: F.xxhash64(one, following))
    short = F.col("n") * 100 < (F.col("n") + 1) * settings.percent
    pairs = distinct.select("key", F.explode_outer(
        F.when(short, F.array(F.xxhash64("n", "rarest"))).otherwise(neighbours)).alias("pair"))
    shared = _written(pairs.withColumn("members", F.count("*").over(Window.partitionBy("pair")))
                      .filter("members > 1"), "line-meetings")
    met = shared.groupBy("key").agg(F.sum("members").alias("meets"))
    known = signed.groupBy("key").agg(*(F.max(c).alias(c) for c in ("n", "bits", "more_bits")))
    about = met.join(known, "key").select("key", "meets", F.struct(
        "key", "n", "bits", "more_bits").alias("line"))
    most = F.max(F.struct("meets", "line")).over(Window.partitionBy("pair"))
    return _written(shared.select("pair", "key").join(about, "key").withColumn("most", most)
                    .select("pair", "line", F.col("most.line").alias("centre")), "line-groups")


def _matching(pairs: DataFrame, lines: DataFrame, settings: LineSettings) -> DataFrame:
    """The pairs ``a, b`` of line keys with ``match``, the verdict on the full word sets."""
    keys = _written(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "line-keys")
    words = _written(lines.join(_lookup(keys), "key").groupBy("key").agg(F.first("line").alias("line"))
                     .select("key", F.array_distinct(_words()).alias("words")), "line-words")
    shared = F.size(F.array_intersect("a_words", "b_words"))
    return _written(
        pairs.join(words.select(F.col("key").alias("a"), F.col("words").alias("a_words")), "a")
        .join(words.select(F.col("key").alias("b"), F.col("words").alias("b_words")), "b")
        .select(*pairs.columns, (shared >= _needed(F.size("a_words"), F.size("b_words"), settings))
                .alias("match")), "line-pairs")


def _groups(lines: DataFrame, meetings: DataFrame,
            settings: LineSettings) -> tuple[DataFrame, DataFrame]:
    """``node, component`` of the lines that matches connect, and all pairs compared for it."""
    to_centre = (meetings.filter((F.col("line.key") != F.col("centre.key"))
                                 & _possible("line", "centre", settings))
                 .select(F.least("line.key", "centre.key").alias("a"),
                         F.greatest("line.key", "centre.key").alias("b")).distinct())
    compared = _matching(_written(to_centre, "line-candidates"), lines, settings)

    # Lines that are still apart from the centre of a group: compare them with all there.
    groups = connected_components(compared.filter("match").select("a", "b"))
    own = _lookup(groups.select(F.col("node").alias("own_node"), "component"))
    central = _lookup(groups.select(F.col("node").alias("main_node"), F.col("component").alias("main")))
    placed = _written(
        meetings.join(own, F.col("line.key") == F.col("own_node"), "left")
        .join(central, F.col("centre.key") == F.col("main_node"), "left")
        .select("pair", "line", F.coalesce("component", "line.key").alias("component"),
                F.coalesce("main", "centre.key").alias("main")), "line-places")
    apart = placed.filter("component <> main").select(
        "pair", F.col("line").alias("x"), F.col("component").alias("x_component"))
    rest = (apart.join(placed.select("pair", F.col("line").alias("y"), "component"), "pair")
            .filter((F.col("x_component") != F.col("component")) & _possible("x", "y", settings))
            .select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b"))
            .distinct().join(compared, ["a", "b"], "left_anti"))
    more = _matching(_written(rest, "line-candidates"), lines, settings)
    return (_written(add_links(groups, more.filter("match").select("a", "b")), "line-components"),
            compared.unionByName(more))


def _with_earlier_match(firsts: DataFrame, meetings: DataFrame, compared: DataFrame,
                        lines: DataFrame, settings: LineSettings) -> DataFrame:
    """The ``key`` of every grouped line that matches a different line before it.

    ``firsts`` has ``key``, ``component`` and ``first``, the place where the line first occurs.
    """
    grouped = _written(firsts.filter("component IS NOT NULL").select("key", "component", "first"),
                       "line-places")
    places = _lookup(grouped.select("key", "first"))

    def later_ones(pairs: DataFrame) -> DataFrame:
        """Of each matching pair, the line that comes later."""
        a, b = (places.select(F.col("key").alias(s), F.col("first").alias(f"{s}_first")) for s in "ab")
        return pairs.filter("match").join(a, "a").join(b, "b").select(
            F.when(F.col("a_first") < F.col("b_first"), F.col("b")).otherwise(F.col("a")).alias("key"))

    def pair_of(one: str, other: str) -> list[Column]:
        return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]

    known = _written(later_ones(compared).distinct(), "line-repeats")
    earliest = grouped.groupBy("component").agg(F.min_by("key", "first").alias("earliest"))
    undecided = _written(grouped.join(known, "key", "left_anti").join(earliest, "component")
                         .filter("key <> earliest"), "line-places")
    with_first = _matching(undecided.select(*pair_of("key", "earliest")).join(
        compared, ["a", "b"], "left_anti"), lines, settings)
    known = _written(known.unionByName(later_ones(with_first).distinct()), "line-repeats")

    open_lines = _lookup(undecided.join(known, "key", "left_anti").select(
        F.col("key").alias("x_key"), F.col("component").alias("x_component"),
        F.col("first").alias("x_first")))
    x = meetings.select("pair", F.col("line").alias("x")).join(open_lines, F.col("x.key") == F.col("x_key"))
    y = meetings.select("pair", F.col("line").alias("y")).join(
        _lookup(grouped), F.col("y.key") == F.col("key"))
    earlier = (x.join(y, "pair").filter((F.col("component") == F.col("x_component"))
                                        & (F.col("first") < F.col("x_first")) & _possible("x", "y", settings))
               .select(*pair_of("x.key", "y.key")).distinct()
               .join(compared.unionByName(with_first), ["a", "b"], "left_anti"))
    return known.unionByName(later_ones(_matching(_written(earlier, "line-candidates"), lines, settings))
                             .distinct()).distinct()


def find_repeated_lines(docs: DataFrame, settings: LineSettings = LineSettings(),
                        id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Which lines of each document repeat an earlier line.

    One row per document that has any: the id; ``repeated``, the sorted numbers
    (from 0) of the lines that match a line before them; ``n_repeated``; and
    ``groups``, for each of these lines the first line of the group that matches
    connect it with, as ``(line_no, first_id, first_line_no)``.

    Lines are split at ``\\n``, words at blanks, and case is ignored.  Earlier
    means a smaller id, or the same document further up.  Null texts have no
    lines; rows with a null id are neither compared nor reported; rows repeated
    under one id count as one document.  Other columns are ignored.  The result is
    a written table; everything else that was written for it is deleted.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "repeated-lines")
    lines = _lines(docs.select(F.col(id_column).alias("id"),
                               F.col(text_column).cast("string").alias("content"))
                   .filter("id IS NOT NULL AND content IS NOT NULL"))
    with temporary_scratch(spark):
        signed = _signed(lines, settings)
        meetings = _meetings(signed, settings)
        groups, compared = _groups(lines, meetings, settings)
        # Every line that occurs again or belongs to a group, with its first place.
        places = F.struct("id", "line_no")
        firsts = _written(
            signed.groupBy("key").agg(F.min(places).alias("first"), F.count("*").alias("n"))
            .join(_lookup(groups.withColumnRenamed("node", "key")), "key", "left")
            .filter("n > 1 OR component IS NOT NULL"), "line-firsts")
        matched = _written(_with_earlier_match(firsts, meetings, compared, lines, settings)
                           .withColumn("matched", F.lit(True)), "line-repeats")
        origins = firsts.groupBy("component").agg(F.min("first").alias("origin"))
        about = (firsts.join(_lookup(matched), "key", "left").join(_lookup(origins), "component", "left")
                 .select("key", "first", "matched", F.coalesce("origin", "first").alias("origin")))
        (signed.select("id", "line_no", "key").join(about, "key")
         .filter((places != F.col("first")) | F.col("matched"))
         .groupBy("id").agg(F.sort_array(F.collect_set(F.struct(
             "line_no", F.col("origin.id").alias("first_id"),
             F.col("origin.line_no").alias("first_line_no")))).alias("groups"))
         .select(F.col("id").alias(id_column), F.col("groups.line_no").alias("repeated"),
                 F.size("groups").cast("long").alias("n_repeated"), "groups").write.parquet(path))
    return spark.read.parquet(path)


def drop_repeated_lines(docs: DataFrame, settings: LineSettings = LineSettings(),
                        id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without their repeated lines; all columns stay.

    A document of which no word is left repeats others altogether and goes; one
    that had no words to begin with stays as it is.
    """
    found_id, found = "found_id", "found_lines"
    while {found_id, found} & set(docs.columns):
        found_id, found = f"_{found_id}", f"_{found}"
    repeated = find_repeated_lines(docs, settings, id_column, text_column).select(
        F.col(id_column).alias(found_id), F.col("repeated").alias(found))
    parts = F.split(F.col(text_column), "\n", -1)
    rest = F.transform(F.array(parts), lambda p: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(p) - 1), F.col(found)), lambda i: F.get(p, i)), "\n"))[0]
    joined = docs.join(_lookup(repeated), F.col(id_column) == F.col(found_id), "left").withColumn(
        text_column, F.when(F.col(found).isNull(), F.col(text_column)).otherwise(rest))
    return joined.filter(F.col(found).isNull() | F.col(text_column).rlike(r"\S")).select(docs.columns)
