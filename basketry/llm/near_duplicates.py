"""Near-duplicate documents by SetSketch registers, confirmed on full sets.

A document is the set of its word shingles.  Each document gets a sketch:
for every register, all shingles draw an exponential variate from their own
hash, the smallest is kept, and only its order of magnitude -- in steps of a
small base -- is stored.  Two documents agree on a register with a
probability close to the Jaccard similarity of their sets, and the sketch of
a union is the larger register of each pair, so sketches merge.

1. One pass over the texts writes the sketches, a few hundred bytes each.
   Documents with equal sets become one class, by a digest of the set.
2. Registers are cut into bands.  Classes that agree on a whole band meet in
   a bucket.  The bands are chosen so that two documents at the wanted
   similarity miss each other in all of them about once in ten million.
3. In every bucket each class is compared with the smallest one only, so a
   bucket of thousands of copies costs thousands of pairs, not millions.
   Every shingle of a set flips one of 512 bits.  Bits that differ mean
   shingles that differ, so most pairs that only share a common passage are
   ruled out where they meet, without a look at their sketches.
4. Where classes of a bucket are then still not connected, they are compared
   with a few others, drawn by hash.  Variants of one text, of which some are
   too far from the smallest, are joined here.
5. Buckets that remain divided are settled exactly: each class outside the
   bucket's first component meets all others there.
6. A pair is first judged by its sketches: the joint likelihood of the
   registers must not rule the wanted similarity out.  What remains is
   compared on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.components import add_links, connected_components
from basketry.llm.text_arrays import TextBlock, blocks, mix
from basketry.session import scratch_path, temporary_scratch


@dataclass(frozen=True)
class SketchSettings:
    """What counts as a near duplicate and how sketches are built."""

    shingle_words: int = 5
    #: Similarity in per cent: link when 100 * intersection >= percent * union.
    percent: int = 80
    bands: int = 40
    band_registers: int = 5
    #: Step between the orders of magnitude a register can hold.
    base: float = 1.001
    #: Rate of the exponential variates; keeps registers of tiny sets above zero.
    rate: float = 20.0
    #: Classes of a divided bucket that all others are compared with before the exact step.
    samples: int = 8

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers


#: Columns that hold the bits of a set, 64 each.
BITS = [f"bits_{i}" for i in range(8)]


def shingle_sets(block: TextBlock, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a block, sorted within each text, and text bounds.

    A text with fewer words than a shingle is one shingle; one without words
    has none.
    """
    hashes, text = block.word_hashes(), block.text_of_word()
    counts = np.diff(block.first_word)
    keys, owners = [], []
    n = len(hashes) - words + 1
    if n > 0:
        key = np.zeros(n, np.uint64)
        for k in range(words):
            key = key * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
        inside = text[:n] == text[words - 1:]
        keys.append(mix(key[inside]))
        owners.append(text[:n][inside])
    for t in np.flatnonzero((counts > 0) & (counts < words)).tolist():
        key = np.uint64(counts[t])
        with np.errstate(over="ignore"):
            for h in hashes[block.first_word[t]:block.first_word[t + 1]]:
                key = key * np.uint64(0xD6E8FEB86659FD93) + h
        keys.append(mix(np.array([key], np.uint64)))
        owners.append(np.array([t]))
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(block.n_texts + 1, np.int64)
    key, owner = np.concatenate(keys), np.concatenate(owners)
    order = np.lexsort((key, owner))
    key, owner = key[order], owner[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
    return key[new], np.searchsorted(owner[new], np.arange(block.n_texts + 1))


def sketch(sets: np.ndarray, bounds: np.ndarray, settings: SketchSettings) -> np.ndarray:
    """Registers (one row per non-empty set) from the smallest variate of each set."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    seeds = mix(np.arange(1, settings.registers + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.empty((len(starts), settings.registers))
    for i, seed in enumerate(seeds):
        # The smallest hash belongs to the smallest variate, so only one is transformed.
        least[:, i] = np.minimum.reduceat(sets * seed, starts)
    variates = -np.log1p(-(least + 1) / 2.0 ** 64 * (1 - 2 ** -50)) / settings.rate
    levels = np.floor(1 - np.log(variates) / np.log(settings.base))
    return np.clip(levels, 0, 65535).astype(">u2")


def parity_bits(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The bits that the shingles of each non-empty set flip, one row of 64-bit words per set."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    bit = np.uint64(1) << (sets & np.uint64(63))
    word = (sets >> np.uint64(6)) % np.uint64(len(BITS))
    return np.stack([np.bitwise_xor.reduceat(np.where(word == i, bit, np.uint64(0)), starts)
                     for i in range(len(BITS))], 1).view(np.int64)


def plausible(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray,
              settings: SketchSettings, margin: float = 16.0) -> np.ndarray:
    """Whether the registers of each pair leave the wanted similarity possible.

    Given both set sizes, the counts of larger, smaller and equal registers
    have a known likelihood for every similarity.  A pair is ruled out only if
    the wanted similarity is ``exp(margin)`` times less likely than the best.
    """
    larger, smaller = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    u = (n_a / (n_a + n_b))[:, None]
    v = 1 - u
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)
    base = settings.base

    def level(x: np.ndarray) -> np.ndarray:
        return -np.log(1 - np.clip(x, 1e-9, 1) * (base - 1) / base) / np.log(base)

    up, down = level(u - v * grid), level(v - u * grid)
    fit = (larger * np.log(up) + smaller * np.log(down)
           + (a.shape[1] - larger - smaller) * np.log(np.clip(1 - up - down, 1e-9, 1)))
    wanted = np.where(grid >= settings.percent / 100 - 0.01, fit, -np.inf).max(1)
    return wanted >= fit.max(1) - margin


def _sketches(docs: DataFrame, settings: SketchSettings) -> DataFrame:
    """``id, n, digest, registers`` and the bits per document, written to the scratch folder."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in blocks(batch.column(1), lower=True):
                sets, bounds = shingle_sets(block, settings.shingle_words)
                n = np.diff(bounds)
                filled = np.flatnonzero(n > 0)
                digests: list = [None] * len(n)
                registers: list = [None] * len(n)
                bits = np.zeros((len(n), len(BITS)), np.int64)
                if len(filled):
                    bits[filled] = parity_bits(sets, bounds)
                    starts = bounds[:-1][filled]
                    sums = np.stack([np.add.reduceat(sets, starts),
                                     np.add.reduceat(mix(sets + np.uint64(99)), starts)], 1)
                    for t, d, r in zip(filled.tolist(), sums, sketch(sets, bounds, settings)):
                        digests[t], registers[t] = d.tobytes(), r.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, block.n_texts), pa.array(n, pa.int64()),
                     pa.array(digests, pa.binary()), pa.array(registers, pa.binary()),
                     *(pa.array(column) for column in bits.T)],
                    names=["id", "n", "digest", "registers", *BITS])

    path = scratch_path(docs.sparkSession, "sketches")
    kind = docs.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n long, digest binary, registers binary, " + ", ".join(f"{b} long" for b in BITS)
    docs.mapInArrow(build, schema).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _written(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _possible(a: str, b: str, settings: SketchSettings) -> Column:
    """Whether the sizes and bits of two sets (struct columns) leave the wanted similarity possible."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    shared = F.ceil((n + m) * settings.percent / (100 + settings.percent))
    differing = sum(F.bit_count(F.col(f"{a}.{bits}").bitwiseXOR(F.col(f"{b}.{bits}"))) for bits in BITS)
    return (F.least(n, m) >= shared) & (differing <= n + m - 2 * shared)


def _confirmed(pairs: DataFrame, sketches: DataFrame, docs: DataFrame,
               settings: SketchSettings) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough, written to the scratch folder."""
    spark = docs.sparkSession
    kind = docs.schema["id"].dataType.simpleString()

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), ">u2").reshape(
                    batch.num_rows, -1) for c in ("a_registers", "b_registers"))
                n_a, n_b = (batch.column(c).to_numpy() for c in ("a_n", "b_n"))
                yield batch.select(["a", "b"]).filter(
                    pa.array(plausible(a, b, n_a, n_b, settings)))

    def build_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in blocks(batch.column(1), lower=True):
                sets, bounds = shingle_sets(block, settings.shingle_words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, block.n_texts),
                     pa.array([sets[i:j].tobytes() for i, j in zip(bounds, bounds[1:])],
                              pa.binary())], names=["id", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch.column("a_set"), batch.column("b_set")):
                x, y = (np.frombuffer(s.as_py(), np.uint64) for s in (x, y))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * shared >= settings.percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    def both_sides(left: DataFrame, right: DataFrame, key: str, value: dict[str, str]) -> DataFrame:
        for side in ("a", "b"):
            left = left.join(right.select(F.col(key).alias(side), *(
                F.col(v).alias(f"{side}_{name}") for name, v in value.items())), side)
        return left

    screened_path, links_path = scratch_path(spark, "pairs"), scratch_path(spark, "links")
    known = sketches.select("id", "n", "registers")
    (both_sides(pairs, known, "id", {"n": "n", "registers": "registers"})
     .mapInArrow(screen, f"a {kind}, b {kind}").write.parquet(screened_path))
    screened = spark.read.parquet(screened_path)
    involved = screened.select(F.col("a").alias("id")).unionByName(
        screened.select(F.col("b").alias("id"))).distinct()
    sets = docs.join(involved, "id", "left_semi").mapInArrow(
        build_sets, f"id {kind}, shingles binary")
    (both_sides(screened, sets, "id", {"set": "shingles"})
     .mapInArrow(compare, f"a {kind}, b {kind}").write.parquet(links_path))
    return spark.read.parquet(links_path)


def find_near_duplicates(docs: DataFrame, settings: SketchSettings = SketchSettings(),
                         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of near-duplicate documents.

    Words are runs of characters other than ASCII white space, A-Z
    lower-cased.  One row per input row: the id; ``n_shingles``;
    ``component_id``, the smallest id reachable over links, itself included;
    ``kept``, whether that is the document itself.

    Documents without words are linked with nothing.  Ids are expected to be
    unique and not null; rows repeated under one id share its outcome, and a
    null id keeps its row and is linked with nothing.  Other columns are ignored.
    The result is a written table; what was written on the way to it is deleted.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "near-duplicates")
    with temporary_scratch(spark):
        _grouped(docs, settings, id_column, text_column).write.parquet(path)
    return spark.read.parquet(path)


def _grouped(docs: DataFrame, settings: SketchSettings, id_column: str,
             text_column: str) -> DataFrame:
    docs = docs.select(F.col(id_column).alias("id"),
                       F.col(text_column).cast("string").alias("text"))
    sketches = _sketches(docs, settings)
    named = sketches.filter("id IS NOT NULL AND n > 0")
    classes = named.groupBy("n", "digest").agg(F.min("id").alias("first"))
    heads = (named.join(classes, ["n", "digest"]).filter("id = first")
             .dropDuplicates(["id"]).select("id", "n", "registers", *BITS))

    # Registers take two bytes each; a band is a slice of them.
    width = 2 * settings.band_registers
    bands = heads.select("id", F.explode_outer(F.transform(
        F.sequence(F.lit(0), F.lit(settings.bands - 1)), lambda i: F.xxhash64(
            i, F.col("registers").substr(i * width + 1, F.lit(width))))).alias("bucket"))
    crowded = bands.groupBy("bucket").count().filter("count > 1").select("bucket")
    signs = heads.select("id", F.struct("id", "n", *BITS).alias("doc"))
    shared = _written(_written(bands.join(crowded, "bucket"), "buckets").join(signs, "id")
                      .select("bucket", "doc"), "buckets")

    leaders = shared.groupBy("bucket").agg(F.min("doc").alias("leader"))
    to_leader = _written(
        shared.join(leaders, "bucket")
        .filter((F.col("doc.id") != F.col("leader.id")) & _possible("doc", "leader", settings))
        .select(F.col("leader.id").alias("a"), F.col("doc.id").alias("b")).distinct(), "pairs")
    groups = connected_components(_confirmed(to_leader, sketches, docs, settings))

    def divided() -> DataFrame:
        """Rows of the buckets that still hold several components."""
        placed = (shared.join(groups, F.col("doc.id") == F.col("node"), "left")
                  .select("bucket", "doc", F.coalesce("component", "doc.id").alias("component")))
        mixed = (placed.groupBy("bucket").agg(F.min("component").alias("main"),
                                              F.max("component").alias("other"))
                 .filter("main <> other").select("bucket", "main"))
        return _written(placed.join(mixed, "bucket"), "buckets")

    def across(some: DataFrame, everyone: DataFrame) -> DataFrame:
        """Pairs of different components that meet in a bucket."""
        some = some.select("bucket", F.col("doc").alias("x"), F.col("component").alias("x_in"))
        return (some.join(everyone, "bucket")
                .filter((F.col("x_in") != F.col("component")) & _possible("x", "doc", settings))
                .select(F.least("x.id", "doc.id").alias("a"), F.greatest("x.id", "doc.id").alias("b"))
                .distinct().join(to_leader, ["a", "b"], "left_anti"))

    drawn = F.xxhash64("doc.id")
    rows = divided()
    samples = (rows.groupBy("bucket", F.pmod(drawn, F.lit(settings.samples)).alias("draw"))
               .agg(F.min(F.struct(drawn, "doc", "component")).alias("one"))
               .select("bucket", "one.doc", "one.component"))
    groups = add_links(groups, _confirmed(across(samples, rows), sketches, docs, settings))

    rows = divided()
    rest = across(rows.filter("component <> main"), rows)
    groups = add_links(groups, _confirmed(rest, sketches, docs, settings))

    component = (classes.join(groups, classes["first"] == groups["node"], "left")
                 .select("n", "digest", F.coalesce("component", "first").alias("component")))
    return (sketches.select("id", "n", "digest").join(component, ["n", "digest"], "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
                    .alias("component_id"))
            .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, settings: SketchSettings = SketchSettings(),
                         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without those that repeat one with a smaller id; all columns stay."""
    repeated = (find_near_duplicates(docs, settings, id_column, text_column)
                .filter("NOT kept").select(id_column))
    return docs.join(repeated, id_column, "left_anti").select(docs.columns)
