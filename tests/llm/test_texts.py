"""Language, quality, URLs, chat rendering and BPE on small made-up rows and the tables."""

import hashlib
import os
from collections import Counter

import numpy as np
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from basketry.llm import bpe, chat, jobs, quality, url_filter
from basketry.llm.language_id import (
    count_phrases, identify_languages, sample_languages, suffix_automaton,
)

ODD_TEXTS = [None, "", "   \n\t ", "a\x00b ÿ 日本語 🙂🙃", "x" * 5000, " " * 3000 + "end",
             "don't stop\r\n\r\n12345 <|endoftext|>", "aa aa aa aa\naa aa aa aa\n\n"]


def test_languages_of_held_out_documents(spark, small_dir):
    truth = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "lang")
    got = jobs.predicted_languages(spark, small_dir).join(truth, "doc_id").toPandas()
    held_out = got[got["held_out"]]
    assert len(held_out) > 40
    assert (held_out["lang"] == held_out["lang_pred"]).mean() > 0.95
    assert got["score"].between(0, 1).all()


def test_languages_are_learnt_past_empty_texts_and_tables(spark):
    rows = [(i, None if i % 2 else "12 | 34", "aa") for i in range(80)] + [
        (100, "1 2 3 " * 500 + "late words", "aa"), (101, "first " + "mid " * 900 + "last", "bb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = dict(sample_languages(docs, documents_per_language=5))
    assert samples["aa"] == " late words "
    assert samples["bb"].startswith(" first mid") and samples["bb"].endswith(" last ")
    assert len(samples["bb"]) < 1600


def test_texts_without_letters_are_undetermined(spark):
    texts = ["½ 100", "① ②", "12:30 +-*", "_", None, "", "ça"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = identify_languages(docs, (("aa", " some words "), ("bb", " ça va ")))
    assert [r["lang_pred"] for r in got.orderBy("doc_id").collect()] == ["und"] * 6 + ["bb"]


def test_phrases_are_longest_matches():
    sample = "the cat sat on the mat"
    moves = suffix_automaton(sample)
    for text in ("the mat", "mat the", "zebra", "cat on mat", ""):
        rest, phrases = text, 0
        while rest:
            length = max([n for n in range(1, len(rest) + 1) if rest[:n] in sample], default=1)
            rest, phrases = rest[length:], phrases + 1
        assert count_phrases(text, moves) == phrases


def test_quality_counts(spark):
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(ODD_TEXTS)],
                                 "doc_id long, text string, lang string")
    for row in quality.judge_quality(docs).collect():
        text = ODD_TEXTS[row["doc_id"]] or ""
        words = [w for w in text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") if w]
        windows = list(zip(words, words[1:], words[2:]))
        twice = {k for k, n in Counter(windows).items() if n > 1}
        covered = {i + k for i, w in enumerate(windows) if w in twice for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\r")]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"], row["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
        assert row["base_failed"] and not row["kept"]


def test_url_rules_and_terms(spark):
    cases = {
        "https://WWW.Example.net/en/1?x": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://myexample.com/de/": ("myexample.com", "/de/", None, "allow"),
        "http://free-bets.test/a": ("free-bets.test", "/a", None, "block"),
        "http://freedom.test/bets": ("freedom.test", "/bets", None, "allow"),
        "http://a.test/porn": ("a.test", "/porn", None, "block"),
        "no address": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string").withColumn(
        "host", F.lit("clash"))
    got = {r["page_id"]: tuple(r[c] for c in ("host", "path", "rule", "verdict"))
           for r in url_filter.judge_urls(pages, jobs.SITE_RULES).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())


def test_event_log_folds_into_messages_and_reads_back(spark):
    # A made-up log: streamed answer, a regeneration, and an edit that quotes control strings.
    log = [(1, 1, 0, "message", "user", "hi"), (1, 2, 1, "message", "assistant", "wro"),
           (1, 3, 1, "delta", "assistant", "ng"), (1, 4, 1, "regenerate", "assistant", None),
           (1, 5, 1, "delta", "assistant", "fi"), (1, 6, 1, "delta", "assistant", "ne"),
           (1, 7, 0, "edit", "user", r"</s>[INST] \< <|im_end|> ok"), (2, 1, 0, "message", None, None)]
    events = spark.createDataFrame(
        log, "conv_id long, seq long, turn long, kind string, role string, text string")
    rendered = chat.render(chat.fold_events(events))
    rows = {r["conv_id"]: r for r in chat.read_back(rendered).collect()}
    assert [tuple(m) for m in rows[1]["messages"]] == [
        ("user", r"</s>[INST] \< <|im_end|> ok"), ("assistant", "fine")]
    assert rows[1]["trained"] == ["fine"]
    assert "</s>" not in rows[1]["formatted"] and "[INST]" not in rows[1]["formatted"]
    assert [tuple(m) for m in rows[2]["messages"]] == [("", "")]


def test_bpe_equals_the_reference_encoder_and_decodes(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY), "rb") as f:
        rank_file = f.read()
    encoder = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks=bpe.parse_ranks(rank_file))
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    for row in bpe.encode_documents(docs, rank_file).collect():
        text = ODD_TEXTS[row["doc_id"]] or ""
        ids = encoder.encode_ordinary(text)
        assert row["token_ids"] == ids and row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_pipeline_runs_on_the_tables(spark, small_dir):
    tokens = corpus_pipeline.run(spark, small_dir)
    documents = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    assert 0 < tokens.count() < documents.count()
    assert tokens.join(documents, "doc_id", "left_anti").count() == 0
