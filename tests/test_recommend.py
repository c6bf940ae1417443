"""Suggested products against a plain count, cut into many small blocks."""

import random
from collections import defaultdict

from basketry.operators import recommend
from basketry.operators.cleaning import clean_transactions
from tests.invoices import line, lines_frame


def test_suggestions_in_small_blocks_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(recommend, "BLOCK_CELLS", 200)
    monkeypatch.setattr(recommend, "BLOCK_PURCHASES", 60)
    rnd = random.Random(3)
    codes = [f"P{i:02d}" for i in range(40)]
    bought = {c: set(rnd.sample(codes[:30], rnd.randint(1, 6))) for c in range(30)}
    # One customer buys nearly everything, one product is bought by nobody else.
    bought[50], bought[51] = set(codes[:36]), {"P39"}
    rows = [line(c, code=p, units=u) for c, ps in bought.items() for p in ps for u in (1, 2)]
    got = defaultdict(list)
    for r in recommend.recommend_products(clean_transactions(lines_frame(spark, rows))).orderBy(
            "CustomerID", "rank").collect():
        got[r["CustomerID"]].append((r["StockCode"], r["score"]))
    holders = {p: {c for c, ps in bought.items() if p in ps} for p in codes}
    for c, own in bought.items():
        scores = {p: round(sum(len(holders[p] & holders[q]) / (len(holders[p]) * len(holders[q])) ** 0.5
                               for q in own), 6) for p in codes if holders[p] and p not in own}
        best = sorted((p for p in scores if scores[p] > 0), key=lambda p: (-scores[p], p))[:5]
        assert [p for p, _ in got[c]] == best
        assert all(abs(score - scores[p]) < 2e-6 for p, score in got[c])
    assert recommend.recommend_products(clean_transactions(lines_frame(spark, rows[:0]))).count() == 0


def test_products_bought_together_take_one_row_each(spark):
    rnd = random.Random(5)
    baskets = {c: rnd.sample(range(20), rnd.randint(1, 20)) for c in range(60)}
    rows = [(c % 7, k, c, p) for c, ps in baskets.items() for p in ps for k in range(3)]
    blocks = spark.createDataFrame(rows, "rows int, columns int, CustomerID long, product long")
    got = recommend.bought_together(blocks, products=20, width=8).collect()
    assert sorted((r["columns"], r["product"]) for r in got) == [(k, p) for k in range(3) for p in range(20)]
    for r in got:
        both = memoryview(r["both"]).cast("i").tolist()
        assert both == [sum(r["product"] in ps and r["columns"] * 8 + i in ps for ps in baskets.values())
                        for i in range(8)]
