"""Cancellations settled against earlier purchases, compared with a plain loop."""

import random
from collections import defaultdict
from decimal import Decimal

from basketry.operators.settlement import net_customer_spend, settled_cancellations
from tests.invoices import line, lines_frame


def test_units_beyond_earlier_purchases_stay_unmatched(spark):
    rows = [line(1, "1", units=5, time="2023-01-01 10:00"),
            line(1, "C2", units=-8, time="2023-01-02 10:00"),
            line(1, "3", units=4, time="2023-01-03 10:00")]
    got = settled_cancellations(lines_frame(spark, rows)).filter("price IS NOT NULL").collect()
    assert [(r["taken_back"], r["unmatched"]) for r in got] == [(5, 3)]


def test_settled_spend_equals_a_plain_loop(spark):
    rnd = random.Random(4)
    rows = {line(rnd.randint(1, 5), "1", rnd.choice("AB"), rnd.randint(1, 6),
                 f"2023-01-{rnd.randint(1, 9):02d} 10:00", rnd.choice([0.5, 1.25]), str(i))
            for i in range(150)}
    rows |= {line(rnd.randint(1, 6), "C9", rnd.choice("AB"), -rnd.randint(1, 9),
                  f"2023-01-{rnd.randint(1, 9):02d} 10:00", rnd.choice([0.5, 1.25, 2.0]), str(i))
             for i in range(120)}
    # One product that one customer buys in a third of all lines.
    rows |= {line(1, "1", "HOT", 1, f"2023-02-01 {i // 60:02d}:{i % 60:02d}", 2.0) for i in range(140)}
    want = defaultdict(lambda: [Decimal(0)] * 3)
    balance = defaultdict(int)
    for invoice, code, _, units, time, price, customer, _ in sorted(
            rows, key=lambda r: (r[4], r[3] < 0, r[5])):
        gross, cancelled, unmatched = want[customer]
        taken = min(-units, balance[customer, code]) if units < 0 else 0
        balance[customer, code] += units if units > 0 else -taken
        exact = Decimal(str(price))
        want[customer] = [gross + max(units, 0) * exact, cancelled + taken * exact,
                          unmatched + (max(-units, 0) - taken) * exact]
    got = net_customer_spend(lines_frame(spark, list(rows) + list(rows)[:40])).collect()
    assert {r["CustomerID"] for r in got} == {int(c) for c, w in want.items() if w[0]}
    for row in got:
        gross, cancelled, unmatched = want[float(row["CustomerID"])]
        assert (row["gross_spend"], row["cancelled_value"], row["unmatched_value"], row["net_spend"]) == (
            float(gross), float(cancelled), float(unmatched), float(gross - cancelled))
