"""Byte-level BPE encoding and decoding with a fixed vocabulary.

A text is cut into pieces by the vocabulary's split pattern and each piece
is encoded on its own, as the merges of the vocabulary would: repeatedly
join the adjacent pair with the lowest rank.  Done literally that takes
quadratic time on long pieces.  Here an Aho-Corasick automaton lists the
tokens that start at each byte, and the encoder walks from left to right,
always trying the longest token first:

* a sequence of tokens is what the merges produce exactly when every two
  neighbours are *compatible*, that is when no merge would join bytes across
  their border before each is complete (the answers are memoised);
* a position from which no compatible continuation exists is marked and
  never tried again, so each position is left at most once per token that
  ends there and the work grows linearly with the piece.

pyahocorasick works on strings, so every byte is written as the Latin-1
character of the same number.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The split pattern published with the byte-level rank files.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Compatible pairs that are remembered before the memo starts afresh; bounds a worker's memory.
MEMO_ENTRIES = 400_000
#: Encoded pieces in each of two generations.  A full one replaces the older,
#: out of which pieces that still occur have moved by then.
MEMO_PIECES = 150_000
#: Longer pieces are encoded but not remembered.
MEMO_PIECE_CHARS = 64


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Read lines of ``base64(token) rank``."""
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in rank_file.splitlines() if line)}


class BytePairCodec:
    """Encodes texts to token ids and back for one vocabulary."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = parse_ranks(rank_file)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self._pieces = regex.compile(pattern).findall
        self._matches = ahocorasick.Automaton()
        self._halves: dict[bytes, list[bytes]] = {}
        for token, rank in self.ranks.items():
            parts = self._merge_to_two(token)
            # Tokens that the merges cannot reach only ever stand for whole pieces.
            if len(parts) <= 2:
                self._halves[token] = parts
                self._matches.add_word(token.decode("latin-1"), (rank, len(token)))
        self._matches.make_automaton()
        self._compatible: dict[tuple[int, int], bool] = {}
        self._known: dict[str, tuple[int, ...]] = {}
        self._older: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; strings of special tokens are ordinary text."""
        ids: list[int] = []
        known, extend = self._known, ids.extend
        for piece in self._pieces(text):
            found = known.get(piece)
            if found is None:
                found = self._older.pop(piece, None) or self._encode_piece(piece.encode("utf-8"))
                if len(piece) <= MEMO_PIECE_CHARS:
                    if len(known) >= MEMO_PIECES:
                        self._older, self._known = known, {}
                        known = self._known
                    known[piece] = found
            extend(found)
        return ids

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def _merge_to_two(self, token: bytes) -> list[bytes]:
        """The parts of a token before its last merge, found merge by merge."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, len(self.ranks)), i)
                           for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    @lru_cache(maxsize=None)
    def _edge(self, token: int, side: int) -> list[tuple[bytes, float]]:
        """What stands at one edge of a token while it is being merged.

        Each part comes with the rank of the merge that consumes it; the
        complete token is never consumed.  ``side`` is 0 for the left edge
        and -1 for the right one.
        """
        part, until = self.tokens[token], float("inf")
        edge = [(part, until)]
        while len(part) > 1:
            part, until = self._halves[part][side], self.ranks[part]
            edge.append((part, until))
        return edge

    def _fits(self, left: int, right: int) -> bool:
        answer = self._compatible.get((left, right))
        if answer is None:
            if len(self._compatible) >= MEMO_ENTRIES:
                self._compatible.clear()
            answer = self._compatible[left, right] = not self._joined(left, right)
        return answer

    def _joined(self, left: int, right: int) -> bool:
        """Whether a merge joins bytes of both tokens; the leftmost of equal merges wins."""
        rank_of = self.ranks.get
        for a, a_until in self._edge(left, -1):
            for b, b_until in self._edge(right, 0):
                rank = rank_of(a + b)
                if rank is not None and rank < a_until and rank <= b_until:
                    return True
        return False

    def _encode_piece(self, piece: bytes) -> tuple[int, ...]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return (whole,)
        size = len(piece)
        starting: list[list[tuple[int, int]]] = [[] for _ in range(size)]
        for last, (rank, length) in self._matches.iter(piece.decode("latin-1")):
            starting[last + 1 - length].append((rank, length))  # shorter ones come first
        dead = bytearray(size + 1)
        chosen: list[int] = []
        ends = [0]
        while ends[-1] < size:
            options = starting[ends[-1]]
            while options:
                rank, length = options[-1]
                end = ends[-1] + length
                if not dead[end] and (not chosen or self._fits(chosen[-1], rank)):
                    chosen.append(rank)
                    ends.append(end)
                    break
                options.pop()
            else:
                # No way on from here: never come back, and shorten the last choice.
                dead[ends.pop()] = 1
                chosen.pop()
                starting[ends[-1]].pop()
        return tuple(chosen)


@lru_cache(maxsize=2)
def _codec(rank_file: bytes, pattern: str) -> BytePairCodec:
    return BytePairCodec(rank_file, pattern)


def read_rank_file(spark: SparkSession, path: str) -> bytes:
    """The bytes of a vocabulary file, local to the driver or on any store Spark reads."""
    if "://" not in path:
        with open(path, "rb") as f:
            return f.read()
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def encode_documents(docs: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text, decode the ids again, and describe both.

    One row per input row: the id, ``n_tokens``, ``token_ids`` (array of
    int), ``ids_sha256`` over the ids as little-endian unsigned 32-bit
    integers, and ``decoded_sha256`` over the decoded bytes, which equals the
    digest of the text's own UTF-8 bytes.  A null text counts as empty, an
    empty text has no tokens; repeated rows give repeated results and other
    columns are ignored.

    The work is local to each row.  The vocabulary (under a megabyte) is
    broadcast once, and every worker builds its automaton on first use.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value, pattern)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = []
                for text in part.column(1):
                    ids = codec.encode(text.as_py() or "")
                    rows.append((len(ids), np.array(ids, "<u4"),
                                 hashlib.sha256(codec.decode(ids)).hexdigest()))
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array([r[0] for r in rows], pa.int64()),
                    pa.array([r[1].astype(np.int32) for r in rows], pa.list_(pa.int32())),
                    pa.array([hashlib.sha256(r[1].tobytes()).hexdigest() for r in rows],
                             pa.string()),
                    pa.array([r[2] for r in rows], pa.string()),
                ], names=[id_column, "n_tokens", "token_ids", "ids_sha256", "decoded_sha256"])

    source = docs.select(id_column, F.col(text_column).cast("string").alias("text"))
    kind = source.schema[id_column].dataType.simpleString()
    return source.mapInArrow(encode, f"`{id_column}` {kind}, n_tokens long, token_ids array<int>,"
                                     " ids_sha256 string, decoded_sha256 string")
