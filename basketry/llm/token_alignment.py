"""Aligning the tokens that two tokenizers give the same text.

Both tokenizers cut a text's bytes into consecutive tokens.  For each batch of
documents the tokens of both sides are laid out by their first byte, and
``pandas.merge_asof``, keyed by document, finds for every token start the
other side's covering token.  The union of both directions holds every
overlapping pair; where tokens of both sides end together, one group of
corresponding tokens ends and the next begins.

Encoding is the expensive part, so it is done once per distinct word.  Neither
tokenizer joins a visible character with a space after it, so texts may be cut
there and each part encoded on its own (a piece vocabulary that does join them
is noticed, and whole texts are encoded instead).

How often two ids are linked over the whole corpus is counted in Spark from the
pairs of each document.  Frequent pairs are looked up by broadcast: fewer than
:data:`FREQUENT_PAIRS` pairs can each have more than that fraction of all links.
The rest are joined by a shuffle, which therefore has no hot keys.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.bpe import SPLIT_PATTERN
from basketry.session import scratch_path

#: Upper bound on the pairs that are looked up by broadcast.
FREQUENT_PAIRS = 1 << 18

#: Characters of text that are aligned together; a longer text is aligned alone.
BATCH_CHARS = 1_000_000
#: Encoded parts and tokens that a worker remembers before it starts afresh.
MEMO_PARTS = 400_000
MEMO_TOKENS = 8_000_000

SPACE_MARK = "▁"

# A part begins with a space and ends before the next space that follows a visible character.
_parts = re.compile(r" \s*+(?:\S++(?:[^\S ]\s*+)?+)*+").findall


def byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def piece_bytes(piece: str) -> bytes:
    """The bytes that a piece of a sentence-piece vocabulary stands for."""
    if re.fullmatch(r"<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace(SPACE_MARK, " ").encode()


def byte_level_ranks(vocabulary_file: bytes) -> dict[bytes, int]:
    """The tokens of a ``tokenizers`` byte-level BPE file by their bytes.

    An id doubles as the merge's rank, so ids must follow the order of the merges.
    """
    model = json.loads(vocabulary_file)["model"]
    ids, alphabet = model["vocab"], byte_level_alphabet()
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    merged = [ids["".join(m)] for m in merges]
    if merged != sorted(merged):
        raise ValueError("the vocabulary's ids don't follow the order of its merges")
    return {bytes(map(alphabet.get, token)): i for token, i in ids.items()
            if len(token) == 1 or merged[0] <= i <= merged[-1]}


class EncodedParts(dict):
    """Codes of text parts, and the tokens of both sides for every code."""

    def __init__(self, byte_level_file: bytes, piece_model: bytes):
        super().__init__()
        ranks = byte_level_ranks(byte_level_file)
        self._byte_level = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                             special_tokens={})
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        by_id = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            by_id[i] = token
        self._bytes = by_id, [piece_bytes(self._pieces.id_to_piece(i))
                              for i in range(len(self._pieces))]
        self.sizes = tuple(np.array([len(b) for b in side]) for side in self._bytes)
        # Ids as text behind each separator, for writing groups.
        self.written = tuple(np.array([[f"{mark}{i}" for i in range(len(side))]
                                       for mark in ",|;"], object) for side in self._bytes)
        joins_words = any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", self._pieces.id_to_piece(i))
                          for i in range(len(self._pieces)))
        self._space = [self._pieces.piece_to_id(SPACE_MARK)]
        self._cut = (lambda text: [text]) if joins_words else _parts
        self.forget()

    def forget(self) -> None:
        self.clear()
        self._new: list[str] = []
        self.equal = np.zeros(0, bool)
        self.ids = [np.zeros(0, np.int64)] * 2
        self.first = [np.zeros(1, np.int64)] * 2

    def __missing__(self, part: str) -> int:
        code = self[part] = len(self)
        self._new.append(part)
        return code

    def codes(self, text: str) -> list[int]:
        """The codes of a text's parts, a space put before the text."""
        return list(map(self.__getitem__, self._cut(f" {text}")))

    def encode_new(self) -> None:
        """Encode the parts first met since the last call."""
        parts, self._new = self._new, []
        if not parts:
            return
        sides = (list(map(self._byte_level.encode_ordinary, parts)),
                 self._pieces.encode([part[1:] for part in parts], num_threads=1))
        # The model puts a space before every text but an empty one.
        sides = sides[0], [ids or self._space for ids in sides[1]]
        equal = np.ones(len(parts), bool)
        for side, known in enumerate(self._bytes):
            counts = np.fromiter(map(len, sides[side]), np.int64, len(parts))
            ids = np.fromiter(chain.from_iterable(sides[side]), np.int64, counts.sum())
            if b"".join(map(known.__getitem__, ids.tolist())) != "".join(parts).encode():
                equal &= [b"".join(map(known.__getitem__, found)) == part.encode()
                          for found, part in zip(sides[side], parts)]
            self.first[side] = np.append(self.first[side],
                                         self.first[side][-1] + np.cumsum(counts))
            self.ids[side] = np.append(self.ids[side], ids)
        self.equal = np.append(self.equal, equal)

    def tokens(self, side: int, codes: np.ndarray, docs: np.ndarray) -> pd.DataFrame:
        """Tokens of a sequence of parts: first byte, document, position and id."""
        first = self.first[side]
        counts = first[codes + 1] - first[codes]
        ends = np.cumsum(counts)
        ids = self.ids[side][np.repeat(first[codes] - ends + counts, counts)
                             + np.arange(counts.sum())]
        sizes = self.sizes[side][ids]
        return pd.DataFrame({"start": np.cumsum(sizes) - sizes, "doc": np.repeat(docs, counts),
                             "at": np.arange(len(ids)), "id": ids})


@lru_cache(maxsize=1)
def _encoded_parts(byte_level_file: bytes, piece_model: bytes) -> EncodedParts:
    return EncodedParts(byte_level_file, piece_model)


def overlapping_tokens(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """All pairs of tokens of one document that share a byte (``at_a``, ``at_b``, ``doc``).

    A token start is covered by the other side's last token that starts no
    later.  Tokens that start together are found from both sides and kept once.
    """
    covered_a = pd.merge_asof(a, b, on="start", by="doc", suffixes=("_a", "_b"))
    covered_b = pd.merge_asof(b, a, on="start", by="doc", suffixes=("_b", "_a"),
                              allow_exact_matches=False)
    together = np.isin(b["start"].to_numpy(), a["start"].to_numpy(), assume_unique=True)
    columns = ["at_a", "at_b", "id_a", "id_b", "doc"]
    return pd.concat([covered_a[columns], covered_b.loc[~together, columns]]).astype("int64")


def _written_groups(known: EncodedParts, a: pd.DataFrame, b: pd.DataFrame,
                    opens: tuple[np.ndarray, np.ndarray]) -> list[str]:
    """``a1,a2|b1;a3|b2,b3`` for each document that has tokens, in order."""
    groups = [np.cumsum(o) - 1 for o in opens]
    sizes = [np.bincount(g) for g in groups]
    before = [np.cumsum(s) - s for s in sizes]
    written = np.empty(len(a) + len(b), object)
    for side, tokens in enumerate((a, b)):
        other = before[1][groups[0]] if side == 0 else (before[0] + sizes[0])[groups[1]]
        mark = np.where(opens[side], 2 if side == 0 else 1, 0)
        written[tokens["at"].to_numpy() + other] = known.written[side][mark, tokens["id"].to_numpy()]
    per_doc = np.bincount(a["doc"]) + np.bincount(b["doc"])
    ends = np.cumsum(per_doc[per_doc > 0])
    return ["".join(written[i:j])[1:] for i, j in zip([0, *ends[:-1]], ends)]


def _align(known: EncodedParts, texts: list[str | None]) -> dict[str, list]:
    """The alignment of every text of a batch, as columns."""
    if len(known) > MEMO_PARTS or known.first[0][-1] > MEMO_TOKENS:
        known.forget()
    parts = [known.codes(text) if text else [] for text in texts]
    known.encode_new()
    docs = np.repeat(np.arange(len(texts)), [len(p) for p in parts])
    codes = np.fromiter(chain.from_iterable(parts), np.int64, len(docs))
    differs = np.zeros(len(texts), bool)
    differs[docs[~known.equal[codes]]] = True
    codes, docs = codes[~differs[docs]], docs[~differs[docs]]
    n = len(texts)
    out = {name: np.zeros(n, np.int64) for name in ("n_a", "n_b", "n_groups", "n_links")}
    out |= {"groups": [""] * n, "pairs": [[]] * n, "pair_links": [[]] * n}
    if not len(codes):
        return out
    a, b = (known.tokens(side, codes, docs) for side in (0, 1))
    links = overlapping_tokens(a, b)
    # Both sides tile the same bytes, so ends meet exactly where the next starts meet.
    starts = a["start"].to_numpy(), b["start"].to_numpy()
    opens = tuple(np.isin(x, y, assume_unique=True) for x, y in (starts, starts[::-1]))
    out["n_a"] = np.bincount(a["doc"], minlength=n)
    out["n_b"] = np.bincount(b["doc"], minlength=n)
    out["n_groups"] = np.bincount(a["doc"], weights=opens[0], minlength=n).astype(np.int64)
    out["n_links"] = np.bincount(links["doc"], minlength=n)
    present = np.flatnonzero(out["n_a"])
    for doc, text in zip(present, _written_groups(known, a, b, opens)):
        out["groups"][doc] = text
    # Distinct pairs of each document with their links.
    pair = (links["id_a"].to_numpy() << 32) | links["id_b"].to_numpy()
    order = np.lexsort((pair, links["doc"].to_numpy()))
    pair, doc = pair[order], links["doc"].to_numpy()[order]
    new = np.flatnonzero(np.r_[True, (pair[1:] != pair[:-1]) | (doc[1:] != doc[:-1])])
    times = np.diff(np.r_[new, len(pair)])
    cuts = np.searchsorted(doc[new], np.arange(1, n))
    out["pairs"], out["pair_links"] = np.split(pair[new], cuts), np.split(times, cuts)
    return out


def align_tokenizers(docs: DataFrame, byte_level_file: bytes, piece_model: bytes,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Align the tokens of a byte-level BPE (A) and a sentence-piece model (B) in every text.

    ``byte_level_file`` is the content of a ``tokenizers`` JSON file,
    ``piece_model`` that of a sentence-piece model which puts a space before
    the text; side A reads that space too.  Strings of special tokens are
    ordinary text.

    One row per input row: the id, ``n_a`` and ``n_b`` tokens, ``n_groups``,
    ``n_links`` overlapping pairs, ``groups`` as text (``a1,a2|b1;a3|b2,b3``,
    the ids of A and B in order), and the distinct linked ids of the document:
    ``pairs`` (``A id << 32 | B id``) with ``pair_links``, how often each is
    linked.  A null or empty text, and one whose tokens don't spell its bytes
    on either side, has no tokens: zeros, empty text and empty arrays.
    Repeated rows give repeated results; other columns are ignored.
    """
    files = docs.sparkSession.sparkContext.broadcast((byte_level_file, piece_model))
    counts = ("n_a", "n_b", "n_groups", "n_links")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _encoded_parts(*files.value)
        for batch in batches:
            chars = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in batch.column(1)])
            cuts = [0, *(np.flatnonzero(np.diff(chars // BATCH_CHARS)) + 1), batch.num_rows]
            for i, j in zip(cuts, cuts[1:]):
                part = batch.slice(i, j - i)
                found = _align(known, part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(found[c], pa.int64()) for c in counts),
                     pa.array(found["groups"], pa.string()),
                     pa.array(found["pairs"], pa.list_(pa.int64())),
                     pa.array(found["pair_links"], pa.list_(pa.int64()))],
                    names=[id_column, *counts, "groups", "pairs", "pair_links"])

    source = docs.select(id_column, F.col(text_column).cast("string").alias("text"))
    kind = source.schema[id_column].dataType.simpleString()
    return source.mapInArrow(align, f"`{id_column}` {kind}, n_a long, n_b long, n_groups long,"
                                    " n_links long, groups string, pairs array<long>,"
                                    " pair_links array<long>")


def with_link_counts(alignments: DataFrame, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Compare every document's links with those of the whole corpus.

    ``alignments`` has ``pairs`` and ``pair_links`` as :func:`align_tokenizers`
    returns them.  A pair's count is the number of links that hold it in all
    documents.  Adds ``n_best``, the links whose count is the highest that their
    B id has with any A id (ties included), and ``count_sum``, the counts of all
    links added up; both are 0 for a document without links.  The two array
    columns are dropped.

    The table is written once to the session's checkpoint folder, because its
    pairs are read again after they have been counted.
    """
    spark = alignments.sparkSession
    path = scratch_path(spark, "alignments")
    (alignments.withColumn("_row", F.monotonically_increasing_id())
     .write.option("parquet.dictionary.page.size", 8 << 20).option("compression", "zstd")
     .parquet(path))
    stored = spark.read.parquet(path)
    pairs = stored.select("_row", F.explode(F.arrays_zip("pairs", "pair_links")).alias("p")).select(
        "_row", F.col("p.pairs").alias("pair"), F.col("p.pair_links").alias("links"))

    b_id = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    counted = pairs.groupBy("pair").agg(F.sum("links").alias("count")).withColumn("b", b_id)
    counts_path = scratch_path(spark, "link-counts")
    counted.write.parquet(counts_path)
    counted = spark.read.parquet(counts_path)
    # One row per id of the B vocabulary at most.
    highest = counted.groupBy("b").agg(F.max("count").alias("highest"))
    judged = counted.join(F.broadcast(highest), "b").select(
        "pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    total = counted.agg(F.sum("count")).first()[0] or 0
    is_frequent = F.col("count") > total // frequent_pairs + 1
    frequent = F.broadcast(judged.filter(is_frequent))

    def per_row(matched: DataFrame) -> DataFrame:
        return matched.groupBy("_row").agg(
            F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
            F.sum(F.col("links") * F.col("count")).alias("count_sum"))

    rare = pairs.join(frequent, "pair", "left_anti").join(judged.filter(~is_frequent), "pair")
    sums = per_row(pairs.join(frequent, "pair")).unionByName(per_row(rare)).groupBy("_row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return stored.drop("pairs", "pair_links").join(sums, "_row", "left").fillna(
        0, ["n_best", "count_sum"]).drop("_row")
