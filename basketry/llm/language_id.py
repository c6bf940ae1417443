"""Language identification by cross-parsing.

Every language is known by a sample of its text, indexed by a suffix
automaton: the smallest automaton that accepts every substring.  To compare
a document with a language, each of its words is cut, left to right, into
the longest phrases that occur anywhere in the sample.  A text in the same
language needs few long phrases, a text in another one many short phrases,
so the language with the fewest phrases per character wins.

A phrase never crosses the end of a word (the blank before and after a word
belongs to it), so a word costs the same wherever it occurs and its phrase
counts are remembered.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"

_words = regex.compile(r"\p{L}+").findall

#: Words whose phrase counts a worker remembers before it starts afresh.
MEMO_WORDS = 500_000


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of each state; state 0 is the start and all states accept."""
    moves: list[dict[str, int]] = [{}]
    longest, suffix = [0], [-1]
    last = 0
    for char in text:
        new = len(moves)
        moves.append({})
        longest.append(longest[last] + 1)
        suffix.append(0)
        state = last
        while state >= 0 and char not in moves[state]:
            moves[state][char] = new
            state = suffix[state]
        if state >= 0:
            target = moves[state][char]
            if longest[target] != longest[state] + 1:
                # Split off the part of the target that the shorter context reaches.
                twin = len(moves)
                moves.append(dict(moves[target]))
                longest.append(longest[state] + 1)
                suffix.append(suffix[target])
                suffix[target] = twin
                while state >= 0 and moves[state].get(char) == target:
                    moves[state][char] = twin
                    state = suffix[state]
                target = twin
            suffix[new] = target
        last = new
    return moves


def count_phrases(text: str, moves: list[dict[str, int]]) -> int:
    """Longest-match phrases that ``text`` falls into; an unseen character is one phrase."""
    phrases, state = 1, 0
    for char in text:
        following = moves[state].get(char)
        if following is None:
            phrases += state != 0
            following = moves[0].get(char)
            if following is None:
                phrases += 1
                following = 0
        state = following
    return phrases - (state == 0)


class PhraseCounter(dict):
    """Phrase counts of a word in every language, computed when first asked for."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        super().__init__()
        self.languages = [lang for lang, _ in samples]
        self._automata = [suffix_automaton(text) for _, text in samples]

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= MEMO_WORDS:
            self.clear()
        padded = f" {word} "
        counts = self[word] = tuple(count_phrases(padded, a) for a in self._automata)
        return counts

    def predict(self, text: str) -> tuple[str, float]:
        """The best language and how clearly it leads the second (0 to 1)."""
        words = _words(text.lower())
        if not words:
            return UNDETERMINED, 0.0
        totals = np.zeros(len(self.languages), np.int64)
        for at in range(0, len(words), 10_000):
            totals += np.array([self[w] for w in words[at:at + 10_000]]).sum(0)
        # Every language parses the same characters, so totals compare as they are.
        order = np.argsort(totals, kind="stable")
        if len(order) == 1:
            return self.languages[0], 1.0
        best, second = int(totals[order[0]]), int(totals[order[1]])
        return self.languages[order[0]], (second - best) / second


@lru_cache(maxsize=2)
def _counter(samples: tuple[tuple[str, str], ...]) -> PhraseCounter:
    return PhraseCounter(samples)


def sample_languages(labelled: DataFrame, documents_per_language: int = 60,
                     chars_per_document: int = 1500, id_column: str = "doc_id",
                     text_column: str = "text", lang_column: str = "lang",
                     ) -> tuple[tuple[str, str], ...]:
    """A bounded sample of each language's labelled text, the same in every run.

    Takes the documents with letters that have the smallest id hashes of each
    language, and of each text ten evenly spaced pieces of its words, as many
    documents and characters as the two parameters say.  Spark keeps the first
    few per partition before it shuffles, so a dominant language is no hot group.
    """
    ids = labelled.select(
        F.col(id_column).alias("id"), F.col(lang_column).alias("lang"),
        F.col(text_column).cast("string").rlike(r"\p{L}").alias("readable")).filter(
            "id IS NOT NULL AND lang IS NOT NULL AND readable").select("id", "lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64(F.col("id").cast("string")), "id")
    chosen = (ids.withColumn("place", F.row_number().over(order))
              .filter(F.col("place") <= documents_per_language).select("id").distinct())
    texts = labelled.select(
        F.col(id_column).alias("id"), F.col(lang_column).cast("string").alias("lang"),
        F.regexp_replace(F.col(text_column).cast("string"), r"[^\p{L}]+", " ").alias("text"))
    piece = chars_per_document // 10
    spread = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda i: F.substring(
        "text", F.floor(i * (F.length("text") - piece) / 9).cast("int") + 1, F.lit(piece))), " ")
    part = F.when(F.length("text") <= chars_per_document, F.col("text")).otherwise(spread)
    # A few dozen ids per language: small by construction.
    rows = texts.join(F.broadcast(chosen), "id").filter(
        "lang IS NOT NULL AND text IS NOT NULL").select("lang", "id", part.alias("text")).collect()
    samples: dict[str, list[str]] = {}
    for lang, _, text in sorted(rows):
        samples.setdefault(lang, []).extend(_words(text.lower()))
    return tuple((lang, f" {' '.join(words)} ") for lang, words in samples.items() if words)


def identify_languages(docs: DataFrame, samples: tuple[tuple[str, str], ...],
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Predict the language of every whole text from the text alone.

    One row per input row: the id, ``lang_pred`` and ``score``, the lead over
    the second-best language as a share of its phrases (0 to 1).  A null text
    and a text without letters are ``und`` with score 0, as is every text when
    there are no samples.  Ties go to the language that sorts first.  Only the
    samples are broadcast; each worker indexes them on first use.
    """
    shared = docs.sparkSession.sparkContext.broadcast(samples)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value) if shared.value else None
        for batch in batches:
            found = [(UNDETERMINED, 0.0) if counter is None else counter.predict(text.as_py() or "")
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([lang for lang, _ in found], pa.string()),
                 pa.array([score for _, score in found], pa.float64())],
                names=[id_column, "lang_pred", "score"])

    source = docs.select(id_column, F.col(text_column).cast("string").alias("text"))
    kind = source.schema[id_column].dataType.simpleString()
    return source.mapInArrow(predict, f"`{id_column}` {kind}, lang_pred string, score double")


def is_held_out(id_column: str = "doc_id") -> Column:
    """A third of the documents, by a checksum of their id, never used for learning."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 == 1, F.lit(False))
