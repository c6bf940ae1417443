"""Token alignment against a plain comparison of byte ranges."""

import os
from collections import Counter

import sentencepiece
import tokenizers

from basketry.llm import jobs
from basketry.llm.token_alignment import align_tokenizers, byte_level_alphabet, piece_bytes, with_link_counts

TEXTS = [
    "The naïve café serves 12,345 crêpes.", "The café", "the  cafe \n\n  opens\tat 8 ", None, "",
    " ", "  two", "日本語 と 🙂🙃", "a ▁ mark that B reads as a space", "<|endoftext|> </s> <s> [INST]",
    "x" * 3000, "line\nbreaks\r\n and blanks here ", "The café", "\x00 zero", "don't won't",
] + [f"The {w} of the {w}s was {w}ing" * 3 for w in ("house", "Straße", "ciudad", "forêt")]


def _files():
    folder = os.environ["TOKENIZER_DIR"]
    out = []
    for name in jobs.ALIGNED_VOCABULARIES:
        with open(os.path.join(folder, name), "rb") as f:
            out.append(f.read())
    return out


def _expected(texts, byte_level_file, piece_model):
    """Links and groups of each text, every pair of tokens compared."""
    a_side = tokenizers.Tokenizer.from_buffer(byte_level_file)
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    alphabet = byte_level_alphabet()
    found = []
    for text in texts:
        a = a_side.encode(f" {text or ''}", add_special_tokens=False)
        b = b_side.encode(text or "")
        sides = ([(i, len(bytes(map(alphabet.get, t)))) for i, t in zip(a.ids, a.tokens)],
                 [(i, len(piece_bytes(b_side.id_to_piece(i)))) for i in b])
        joined = b"".join(piece_bytes(b_side.id_to_piece(i)) for i in b)
        if not text or joined != f" {text}".encode():
            found.append((0, 0, [], ""))
            continue
        placed = []
        for side in sides:
            at, spans = 0, []
            for i, size in side:
                spans.append((at, at + size, i))
                at += size
            placed.append(spans)
        links = [(x[2], y[2]) for x in placed[0] for y in placed[1] if x[0] < y[1] and y[0] < x[1]]
        ends = sorted({x[1] for x in placed[0]} & {y[1] for y in placed[1]})
        groups = [[[str(i) for s, e, i in side if start < e <= end] for side in placed]
                  for start, end in zip([0, *ends], ends)]
        found.append((len(placed[0]), len(placed[1]), links,
                      ";".join("|".join(map(",".join, g)) for g in groups)))
    return found


def test_alignment_equals_all_pairs_of_byte_ranges(spark):
    files = _files()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, pairs string")
    expected = _expected(TEXTS, *files)
    counts = Counter(link for _, _, links, _ in expected for link in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    aligned = align_tokenizers(docs, *files)
    # With few frequent pairs allowed, most counts come through the shuffle join.
    for frequent in (4, 1 << 18):
        got = {r["doc_id"]: r for r in with_link_counts(aligned, frequent).collect()}
        assert len(got) == len(TEXTS)
        for i, (n_a, n_b, links, groups) in enumerate(expected):
            row = got[i]
            assert (row["n_a"], row["n_b"], row["groups"]) == (n_a, n_b, groups), TEXTS[i]
            assert row["n_groups"] == (groups.count(";") + 1 if groups else 0)
            assert row["n_links"] == len(links)
            assert row["n_best"] == sum(counts[x] == highest[x[1]] for x in links)
            assert row["count_sum"] == sum(counts[x] for x in links)


def test_repeated_rows_and_empty_tables(spark):
    files = _files()
    docs = spark.createDataFrame([(None, "The café"), (7, "The café"), (7, "The café")],
                                 "doc_id long, text string")
    rows = with_link_counts(align_tokenizers(docs, *files)).collect()
    assert len(rows) == 3 and len({r["count_sum"] for r in rows}) == 1
    assert with_link_counts(align_tokenizers(docs.limit(0), *files)).count() == 0
