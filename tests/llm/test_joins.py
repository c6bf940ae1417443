"""Near duplicates, repeated lines and benchmark overlaps against brute force."""

import random
import re

from pyspark.sql import functions as F

from basketry.llm import near_duplicates
from basketry.llm.decontamination import drop_contaminated, find_benchmark_overlaps
from basketry.llm.line_dedup import drop_repeated_lines, find_repeated_lines
from basketry.llm.near_duplicates import SketchSettings, drop_near_duplicates, find_near_duplicates

WORDS = [f"w{i}" for i in range(400)]


def _variants(seed: int, originals: int, words: int, changed: int) -> list[str]:
    """Invented texts, each followed by copies with a few words replaced."""
    rnd, texts = random.Random(seed), []
    for _ in range(originals):
        base = [rnd.choice(WORDS) for _ in range(words)]
        for k in range(rnd.randrange(1, 6)):
            copy = list(base)
            for _ in range(rnd.randrange(changed + 1) if k else 0):
                copy[rnd.randrange(words)] = rnd.choice(WORDS)
            texts.append(" ".join(copy))
    return texts


def _components(sets: dict, percent: int = 80) -> dict:
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            shared = len(sets[i] & sets[j])
            if i < j and shared and 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    return group


def test_near_duplicates_equal_all_pairs(spark):
    texts = [*_variants(1, 25, 40, 6), "One", "one", "two words", "Two  Words", "", None, " \n"]
    docs = spark.createDataFrame([(i + 5, t) for i, t in enumerate(texts)], "doc_id long, text string"
                                 ).withColumn("n", F.lit("x")).withColumn("id", F.lit(1))
    got = {r["doc_id"]: r for r in find_near_duplicates(docs, SketchSettings(shingle_words=2)).collect()}
    sets = {}
    for i, t in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i + 5] = set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set()
    wanted = _components(sets)
    assert {i: r["component_id"] for i, r in got.items()} == wanted
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    kept = drop_near_duplicates(docs, SketchSettings(shingle_words=2))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(wanted.values()))


def test_texts_with_a_common_passage_are_ruled_out_where_they_meet(spark, monkeypatch):
    passage = " ".join(WORDS[:60])
    texts = [passage + "".join(f" own{i}x{k}" for k in range(30)) for i in range(120)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[7] + " end"])), "doc_id long, text string")
    compared, confirmed = [], near_duplicates._confirmed

    def counted(pairs, *others):
        compared.append(pairs.count())
        return confirmed(pairs, *others)

    monkeypatch.setattr(near_duplicates, "_confirmed", counted)
    groups = find_near_duplicates(docs, SketchSettings(shingle_words=2)).collect()
    assert {r["doc_id"]: r["component_id"] for r in groups} == {**{i: i for i in range(120)}, 120: 7}
    assert sum(compared) < len(texts)


def test_repeated_lines_equal_all_pairs(spark):
    lines = _variants(2, 30, 14, 2) + ["short line", "line short"] * 3 + [
        "one", "one one", "four words match five", "five words match four plainly", "words match four"]
    random.Random(4).shuffle(lines)
    # The second line matches nothing before it, only the third, which matches both.
    z = [f"z{i}" for i in range(10)]
    lines += [" ".join(z), " ".join(["x", "y", *z[2:]]), " ".join(["x", *z[1:]])]
    docs = {i: "\n".join(lines[3 * i:3 * i + 3]) for i in range(-(-len(lines) // 3))}
    table = spark.createDataFrame([*docs.items(), (900, None), (901, "")], "doc_id long, text string"
                                  ).withColumn("key", F.lit(1)).withColumn("found_lines", F.lit(1))
    places = [(i, k, set(line.split())) for i, t in docs.items() for k, line in enumerate(t.split("\n"))]
    sets = {n: s for n, (_, _, s) in enumerate(places) if s}
    wanted = {places[n][:2] for n in sets if any(
        m < n and 100 * len(sets[m] & sets[n]) >= 80 * len(sets[m] | sets[n]) for m in sets)}
    group = _components(sets)
    assert {places[n][:2] for n, g in group.items() if n != g} > wanted  # some only match later lines
    got = {(r["doc_id"], g["line_no"]): (g["first_id"], g["first_line_no"])
           for r in find_repeated_lines(table).collect() for g in r["groups"]}
    assert got == {places[n][:2]: places[g][:2] for n, g in group.items() if places[n][:2] in wanted}
    rest = {r["doc_id"]: r["text"] for r in drop_repeated_lines(table).collect()}
    for i, text in docs.items():
        left = [x for k, x in enumerate(text.split("\n")) if (i, k) not in wanted]
        assert rest.get(i, "") == "\n".join(left)
    assert rest[900] is None and rest[901] == ""


def test_benchmark_passages_survive_substitutions(spark):
    rnd = random.Random(6)
    items = [[rnd.choice(WORDS) for _ in range(30)] for _ in range(4)]
    filler = [" ".join(f"v{rnd.randrange(300)}" for _ in range(60)) for _ in range(6)]
    changed = [w if k % 9 else "other" for k, w in enumerate(items[1])]
    texts = [f"{filler[0]} {' '.join(items[0]).upper()}, {filler[1]}", f"{filler[2]} {' '.join(changed)}",
             filler[3], " ".join(items[2][:6]) + " " + filler[4], None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn(
        "item", F.lit(1)).withColumn("words", F.lit(1))
    benchmark = spark.createDataFrame(
        [(i, " ".join(w)) for i, w in enumerate(items)] + [(8, None), (9, "too short")],
        "item_id long, text string")
    found = {r["doc_id"]: r["items"] for r in find_benchmark_overlaps(docs, benchmark).collect()}
    assert found == {0: [0], 1: [1], 2: [], 3: [], 4: [], 5: []}
    assert sorted(r["doc_id"] for r in drop_contaminated(docs, benchmark).collect()) == [2, 3, 4, 5]
    assert find_benchmark_overlaps(docs, benchmark.limit(0)).filter("contaminated").count() == 0


def test_benchmark_items_of_every_length_equal_all_alignments(spark):
    rnd = random.Random(9)
    items = {n: [f"i{n}w{k}" for k in range(n)] for n in range(1, 24)}
    texts = []
    for n, item in items.items():
        for changed in range(4):
            copy = list(item)
            for k in rnd.sample(range(n), min(changed, n)):
                copy[k] = "other"
            texts.append([rnd.choice(WORDS), *copy, *rnd.choices(WORDS, k=3)])

    def overlaps(text: list[str], item: list[str]) -> bool:
        n = min(len(item), 13)
        least = 100 if len(item) < 8 else 80
        return len(item) >= 4 and any(
            100 * sum(text[i + k] == item[j + k] for k in range(n)) >= least * n
            for j in range(len(item) - n + 1) for i in range(len(text) - n + 1))

    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()],
                                      "item_id long, text string")
    got = {r["doc_id"]: r["items"] for r in find_benchmark_overlaps(docs, benchmark).collect()}
    wanted = {i: [n for n, w in items.items() if overlaps(t, w)] for i, t in enumerate(texts)}
    assert got == wanted and sum(map(len, wanted.values())) > 40


def test_no_lines_repeat_without_comparable_lines(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \r\n\t\r\n\r"), (4, "once"), (5, "\r\n\r")],
                                 "doc_id long, text string")
    assert find_repeated_lines(docs).count() == 0
    assert find_repeated_lines(docs.limit(0)).count() == 0


def test_copies_of_documents_with_short_lines_go(spark):
    text = "Heading\n\nthis line has more than five words\nyours truly"
    docs = spark.createDataFrame([(1, text), (2, text), (3, "Heading\nnew")], "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in drop_repeated_lines(docs).collect()} == {1: text, 3: "new"}
