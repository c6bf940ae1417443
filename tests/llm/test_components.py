"""Connected components against a search over all links."""

import random

from basketry.llm.components import add_links, connected_components


def _smallest_reachable(links: list) -> dict:
    group = {n: n for link in links for n in link}
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = {n: low if g == high else g for n, g in group.items()}
    return group


def _collected(groups) -> dict:
    rows = groups.collect()
    assert len(rows) == len({r["node"] for r in rows})
    return {r["node"]: r["component"] for r in rows}


def test_components_equal_a_search(spark):
    rnd = random.Random(3)
    chain = [(n, n + 1) for n in range(500, 530)]
    star = [(600 + n, 650) for n in range(40)]
    links = [(rnd.randrange(120), rnd.randrange(120, 240)) for _ in range(90)] + chain + star
    bridges = [(505, 610), (700, 701), (701, 3), (650, 640), (800, 801)]
    schema = "a long, b long"
    groups = connected_components(spark.createDataFrame(links + links[:5], schema))
    assert _collected(groups) == _smallest_reachable(links)
    both = add_links(groups, spark.createDataFrame(bridges, schema))
    assert _collected(both) == _smallest_reachable(links + bridges)
    nothing = spark.createDataFrame([], schema)
    assert _collected(connected_components(nothing)) == {}
    assert _collected(add_links(groups, nothing)) == _smallest_reachable(links)
