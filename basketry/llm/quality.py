"""Quality rules for documents: simple counts and divergence from the language.

A document fails outright when it is very short or mostly repeats itself.
The others are compared with their language: the histogram of character
classes and the histogram of the language's common words, each by the
Jensen-Shannon distance to the same histogram over all documents of that
language.  Text that is not prose -- tables, symbol noise, shouting, lists
of keywords -- lies far from both.

Two passes over the texts.  The first adds up the reference histograms: a
fixed number of integers per partition and language, whatever the size of
the corpus.  Words are counted by a hash bucket, so the vocabulary never has
to be shuffled; common words dominate their buckets.  The second pass
judges each document on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.text_arrays import TextBlock, blocks

SYMBOLS = b"#*$%&|<>"

# Classes of bytes: lower case, upper case, digits, blanks, line ends,
# sentence marks, other ASCII marks, and the letters beyond ASCII.
_CLASS = np.full(256, 6)
_CLASS[[*b"abcdefghijklmnopqrstuvwxyz"]] = 0
_CLASS[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 1
_CLASS[[*b"0123456789"]] = 2
_CLASS[[*b" \t"]] = 3
_CLASS[[*b"\r\n\x0b\x0c"]] = 4
_CLASS[[*b".,;:!?'\"()-"]] = 5
_CLASS[128:] = 7
N_CLASSES = 8
WORD_BUCKETS = 1 << 14


@dataclass(frozen=True)
class QualityRules:
    """Limits of the quality verdict; the defaults suit web prose."""

    min_words: int = 50
    max_repeated_share: float = 0.5
    window: int = 3
    #: Words by which a language is known; each language keeps its own.
    common_words: int = 100
    #: Largest distance of the character classes, asked of texts of ``min_chars``.
    max_class_distance: float = 0.2
    min_chars: int = 200
    #: Largest distance of the common words, asked of texts of ``min_common_words``.
    max_word_distance: float = 0.5
    min_common_words: int = 100
    #: A language is a reference only with so many documents.
    min_reference_documents: int = 20


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Distance (0 to 1) between rows of ``p`` and ``q``, each summing to 1."""
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (np.where(p > 0, p * np.log2(p / m), 0) + np.where(q > 0, q * np.log2(q / m), 0))
    return np.sqrt(np.clip(gain.sum(-1) / 2, 0, 1))


def _histogram(rows: np.ndarray, values: np.ndarray, n_rows: int, n_values: int) -> np.ndarray:
    return np.bincount(rows * n_values + values, minlength=n_rows * n_values).reshape(
        n_rows, n_values)


def _classes(block: TextBlock) -> np.ndarray:
    """Characters of each class per text (a character beyond ASCII counts once)."""
    whole = (block.data & 0xC0) != 0x80
    text = np.repeat(np.arange(block.n_texts), np.diff(block.offsets))
    return _histogram(text[whole], _CLASS[block.data[whole]], block.n_texts, N_CLASSES)


def _word_buckets(lowered: TextBlock) -> np.ndarray:
    return (lowered.word_hashes() % np.uint64(WORD_BUCKETS)).astype(np.int64)


def language_references(docs: DataFrame, rules: QualityRules,
                        text_column: str, lang_column: str) -> dict[str | None, dict]:
    """Reference histograms of every language, over all documents.

    What reaches Spark's shuffle and the driver is a fixed number of counts
    per language.
    """
    size = N_CLASSES + WORD_BUCKETS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str | None, np.ndarray] = {}
        n_docs: dict[str | None, int] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for first, block in blocks(batch.column(0)):
                own = langs[first:first + block.n_texts]
                classes = _classes(block)
                lowered = TextBlock(batch.column(0).slice(first, block.n_texts), lower=True)
                buckets, text = _word_buckets(lowered), lowered.text_of_word()
                for lang in set(own.tolist()):
                    mine = np.array([x == lang for x in own])
                    total = totals.setdefault(lang, np.zeros(size, np.int64))
                    total[:N_CLASSES] += classes[mine].sum(0)
                    total[N_CLASSES:] += np.bincount(buckets[mine[text]], minlength=WORD_BUCKETS)
                    n_docs[lang] = n_docs.get(lang, 0) + int(mine.sum())
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(used) + 1), pa.string()),
                 pa.array([-1, *used.tolist()], pa.int32()),
                 pa.array([n_docs[lang], *total[used].tolist()], pa.int64())],
                names=["lang", "slot", "n"])

    counted = (docs.select(F.col(text_column).cast("string"), F.col(lang_column).cast("string"))
               .mapInArrow(count, "lang string, slot int, n long")
               .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    references: dict[str | None, dict] = {}
    for lang, rows in counted.groupby("lang", dropna=False):
        total = np.zeros(size + 1)
        total[rows["slot"]] = rows["n"]  # slot -1, the number of documents, comes last
        words = total[N_CLASSES:-1]
        if total[-1] >= rules.min_reference_documents and words.sum():
            common = np.sort(np.argsort(-words, kind="stable")[:rules.common_words])
            references[None if pd.isna(lang) else lang] = {
                "classes": total[:N_CLASSES] / total[:N_CLASSES].sum(), "common": common,
                "words": np.append(words[common], words.sum() - words[common].sum()) / words.sum()}
    return references


def _repeated_words(block: TextBlock, hashes: np.ndarray, window: int) -> np.ndarray:
    """Words of each text that lie in a window which the text holds more than once."""
    text = block.text_of_word()
    n = len(hashes) - window + 1
    if n <= 0:
        return np.zeros(block.n_texts, np.int64)
    key = np.zeros(n, np.uint64)
    for k in range(window):
        key = key * np.uint64(0x100000001B3) + hashes[k:k + n]
    inside = np.flatnonzero(text[:n] == text[window - 1:])
    order = inside[np.lexsort((key[inside], text[inside]))]
    same = (key[order][1:] == key[order][:-1]) & (text[order][1:] == text[order][:-1])
    twice = np.zeros(len(order), bool)
    twice[1:] |= same
    twice[:-1] |= same
    covered = np.zeros(len(hashes), bool)
    for k in range(window):
        covered[order[twice] + k] = True
    return np.bincount(text[covered], minlength=block.n_texts)


def _duplicate_lines(block: TextBlock) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    filled = np.diff(block.offsets) > 0
    breaks = np.flatnonzero(block.data == 10)
    starts = np.sort(np.concatenate([block.offsets[:-1][filled], breaks + 1]))
    closing = np.sort(np.concatenate([block.offsets[1:][filled], breaks]))
    # A line break at the very end of a text leaves an empty last line.
    has_word = np.searchsorted(block.word_starts, closing) > np.searchsorted(
        block.word_starts, starts)
    starts, closing = starts[has_word], closing[has_word]
    text = np.searchsorted(block.offsets, starts, side="right") - 1
    key = block.hashes(starts, closing)
    order = np.lexsort((key, text))
    again = (key[order][1:] == key[order][:-1]) & (text[order][1:] == text[order][:-1])
    return np.bincount(text[order][1:][again], minlength=block.n_texts)


def _distances(texts: pa.Array, block: TextBlock, langs: list, references: dict,
               ) -> tuple[np.ndarray, np.ndarray]:
    """Distances of each text from its language; 0 where the language has no reference."""
    class_distance, word_distance = np.zeros(block.n_texts), np.zeros(block.n_texts)
    classes = _classes(block)
    lowered = TextBlock(texts, lower=True)
    buckets, text = _word_buckets(lowered), lowered.text_of_word()
    for lang in set(langs) & references.keys():
        known = references[lang]
        mine = np.array([x == lang for x in langs])
        rank = np.full(WORD_BUCKETS, len(known["common"]))
        rank[known["common"]] = np.arange(len(known["common"]))
        words = _histogram(text, rank[buckets], block.n_texts, len(known["common"]) + 1)[mine]
        own = classes[mine]
        class_distance[mine] = jensen_shannon(
            own / np.maximum(own.sum(1, keepdims=True), 1), known["classes"])
        word_distance[mine] = jensen_shannon(
            words / np.maximum(words.sum(1, keepdims=True), 1), known["words"])
    return class_distance, word_distance


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules(),
                  id_column: str = "doc_id", text_column: str = "text",
                  lang_column: str = "lang") -> DataFrame:
    """Count, compare and judge every document.

    One row per input row: the id; ``n_words``; ``word_chars`` (characters in
    words); ``n_symbols``; ``n_dup_lines`` (lines with a word that equal an
    earlier line); ``n_repeat_words`` (words inside a three-word window that
    the text holds more than once, the first time included);
    ``class_distance`` and ``word_distance`` from the language;
    ``base_failed`` and ``kept``.

    A null text counts as empty and fails.  Documents of a null language are
    compared with each other.  A language with few documents has no
    reference, and short texts are not held against one: such documents are
    judged by the counts alone.  Other columns are ignored.
    """
    references = language_references(docs, rules, text_column, lang_column)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "class_distance", "word_distance", "base_failed", "kept"]
    symbols = np.isin(np.arange(256), [*SYMBOLS])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in blocks(batch.column(1)):
                part = batch.slice(first, block.n_texts)
                n_words = np.diff(block.first_word)
                whole = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
                in_words = np.concatenate(
                    [[0], np.cumsum(whole[block.word_ends] - whole[block.word_starts])])
                word_chars = np.diff(in_words[block.first_word])
                n_chars = np.diff(whole[block.offsets])
                repeated = _repeated_words(block, block.word_hashes(), rules.window)
                far_class, far_word = _distances(
                    part.column(1), block, part.column(2).to_pylist(), references)
                failed = (n_words < rules.min_words) | (
                    repeated > rules.max_repeated_share * n_words)
                kept = ~failed & ~(
                    (n_chars >= rules.min_chars) & (far_class > rules.max_class_distance)) & ~(
                    (n_words >= rules.min_common_words) & (far_word > rules.max_word_distance))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *map(pa.array, (
                        n_words, word_chars, block.per_text(np.flatnonzero(symbols[block.data])),
                        _duplicate_lines(block), repeated, far_class, far_word, failed, kept))],
                    names=[id_column, *names])

    source = docs.select(id_column, F.col(text_column).cast("string").alias("text"),
                         F.col(lang_column).cast("string").alias("lang"))
    kind = source.schema[id_column].dataType.simpleString()
    types = ["long"] * 5 + ["double"] * 2 + ["boolean"] * 2
    return source.mapInArrow(judge, ", ".join(
        [f"`{id_column}` {kind}", *(f"{n} {t}" for n, t in zip(names, types))]))


def keep_good(docs: DataFrame, rules: QualityRules = QualityRules(), id_column: str = "doc_id",
              text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The documents that pass; all columns stay.

    Documents that share an id stay or go together, and those without an id go.
    """
    good = judge_quality(docs, rules, id_column, text_column, lang_column).filter("kept")
    return docs.join(good.select(id_column), id_column, "left_semi").select(docs.columns)
