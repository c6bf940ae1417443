"""The repeat-purchase forecast on made-up customers with known habits."""

import random
from datetime import datetime, timedelta

from basketry.operators.cleaning import clean_transactions
from basketry.operators.forecast import repeat_purchase_forecast
from tests.invoices import line, lines_frame

END = datetime(2023, 12, 1, 12)


def _purchases(customers: int) -> list[tuple]:
    """Half of the customers buy about monthly, the others once."""
    rnd, rows = random.Random(5), []
    for c in range(customers):
        for _ in range(12 if c % 2 else 1):
            rows.append((c, END - timedelta(days=rnd.randint(1, 360))))
    return [*rows, (0, END)]


def _forecast(spark, purchases) -> dict:
    rows = [line(c, str(i), time=t.strftime("%Y-%m-%d %H:%M")) for i, (c, t) in enumerate(purchases)]
    clean = clean_transactions(lines_frame(spark, rows + rows[:20]))
    return {r["CustomerID"]: r for r in repeat_purchase_forecast(clean).collect()}


def test_backtest_beats_one_chance_for_all(spark):
    purchases = _purchases(200)
    got = _forecast(spark, purchases)
    start = END - timedelta(days=90)
    known = {c for c, t in purchases if t <= start}
    assert {c for c, r in got.items() if r["backtest_chance"] is not None} == known
    assert {c for c, r in got.items() if r["bought"]} == {c for c, t in purchases if t > start} & known
    assert all(0 <= r["chance"] <= 1 for r in got.values())
    outcomes = [(got[c]["backtest_chance"], float(got[c]["bought"])) for c in known]
    share = sum(b for _, b in outcomes) / len(outcomes)
    error = sum((p - b) ** 2 for p, b in outcomes) / len(outcomes)
    assert error < 0.8 * share * (1 - share)


def test_later_purchases_do_not_reach_the_backtest(spark):
    purchases = _purchases(60)
    start = END - timedelta(days=90)
    fewer = [(c, t) for c, t in purchases if t <= start or t == END]
    all_of_them, without = _forecast(spark, purchases), _forecast(spark, fewer)
    for c, r in without.items():
        assert r["backtest_chance"] == all_of_them[c]["backtest_chance"]


def test_short_histories_have_no_estimate(spark):
    got = _forecast(spark, [(1, END), (2, END - timedelta(days=89))])
    assert [(r["chance"], r["backtest_chance"], r["bought"]) for r in got.values()] == [(None,) * 3] * 2
    assert _forecast(spark, []) == {}
    assert _forecast(spark, [(1, END), (1, END - timedelta(days=90))])[1]["chance"] > 0.5
