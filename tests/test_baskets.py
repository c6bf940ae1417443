"""Frequent product pairs against a count of all pairs."""

import random
from collections import Counter
from itertools import combinations

from basketry.operators.baskets import BLOCK_PRODUCTS, product_pairs
from basketry.operators.cleaning import clean_transactions
from tests.invoices import line, lines_frame


def test_pairs_equal_a_count_of_all_pairs(spark):
    rnd = random.Random(8)
    codes = [f"P{i:03d}" for i in range(2 * BLOCK_PRODUCTS + 7)]
    # Two baskets hold every product; they are spread over several blocks.
    baskets = [codes, codes] + [rnd.sample(codes[:9], rnd.randint(1, 4)) for _ in range(60)]
    rows = [line(i % 7, str(i), code, rnd.randint(1, 3), text=t)
            for i, basket in enumerate(baskets) for code in basket for t in ("a", "b")]
    got = product_pairs(clean_transactions(lines_frame(spark, rows)), least_percent=3).collect()
    held = Counter(c for basket in baskets for c in basket)
    together = Counter(p for basket in baskets for p in combinations(sorted(basket), 2))
    want = {p: n for p, n in together.items() if 100 * n >= 3 * len(baskets)}
    assert {(r["product_a"], r["product_b"]): r["baskets"] for r in got} == want
    assert len(want) > BLOCK_PRODUCTS ** 2
    for r in got:
        a, b, n = held[r["product_a"]], held[r["product_b"]], r["baskets"]
        assert abs(r["lift"] - n * len(baskets) / a / b) < 1e-9
        assert (r["support"], r["confidence_ab"], r["confidence_ba"]) == (n / len(baskets), n / a, n / b)
