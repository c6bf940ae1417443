"""Hand-worked fixtures: an edge-case invoice table and small numeric inputs."""

import math

import pytest

from basketry.operators import distributions, ranking, reduction, summaries
from basketry.operators.clustering import fit_kmeans, with_clusters

# Made-up invoice lines covering the cleaning traps (duplicates judged on typed
# values, quotes, lower-case cancellations, missing tokens, NaN prices).
EDGE_CSV = """InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
1001,A1,MUG,2,2011-01-07 23:00:00,2.5,1.0,United Kingdom
1001,A1,MUG,2,2011-01-07 23:00:00,2.50,1.0,United Kingdom
1001,A2,,4,2011-01-07 23:00:00,1.25,1.0,United Kingdom
1002,A1,MUG,6,2011-01-08 01:00:00,2.5,1.0,France
1003,B1,"7"" FRAME, RED",1,2010-12-05 10:00:00,10.0,2.0,Spain
1004,B1,"7"" FRAME, RED",3,2011-12-05 12:00:00,10.0,2.0,France
c1005,A1,MUG,1,2011-06-01 09:00:00,4.0,3.0,
,A1,MUG,1,2011-07-01 09:00:00,4.0,3.0,NA
1006,A2,,1,2011-12-04 13:00:00,12.5,4.0,Germany
1006,A2,Unknown Product,1,2011-12-04 13:00:00,12.5,4.0,Germany
1007,P1,PAD,1,2011-03-01 08:00:00,0.001,5.0,United Kingdom
C1008,A1,MUG,1,2011-12-09 12:00:00,2.5,1.0,United Kingdom
1009,A1,MUG,0,2011-05-02 10:00:00,2.5,6.0,Spain
1010,A1,MUG,-2,2011-05-02 10:00:00,2.5,6.0,Spain
1011,A1,MUG,2,2011-05-02 10:00:00,0.0,6.0,Spain
1012,A1,MUG,2,2011-05-02 10:00:00,NaN,6.0,Spain
1013,A1,MUG,2,2011-05-02 10:00:00,2.5,,Spain
1014,A1,MUG,2,not a date,2.5,6.0,Spain
"""

EXPECTED = {
    1: dict(order_count=2, total_quantity=12, total_spend=25.0, avg_unit_price=2.0833,
            avg_basket_size=4.0, active_months=1, shopping_hour_mean=15.6667,
            weekend_purchase_ratio=0.3333, dominant_country="United Kingdom",
            customer_lifespan_days=0, recency_days=331, spend_segment="Medium",
            frequency_segment="Regular", recency_segment="Dormant"),
    2: dict(order_count=2, total_quantity=4, total_spend=40.0, avg_unit_price=10.0,
            avg_basket_size=2.0, active_months=1, shopping_hour_mean=11.0,
            weekend_purchase_ratio=0.5, dominant_country="France", customer_lifespan_days=365,
            recency_days=0, spend_segment="High", frequency_segment="Frequent",
            recency_segment="Fresh"),
    3: dict(order_count=2, total_quantity=2, total_spend=8.0, avg_unit_price=4.0,
            avg_basket_size=1.0, active_months=2, shopping_hour_mean=9.0,
            weekend_purchase_ratio=0.0, dominant_country=None, customer_lifespan_days=30,
            recency_days=157, spend_segment="Low", frequency_segment="Frequent",
            recency_segment="Active"),
    4: dict(order_count=1, total_quantity=2, total_spend=25.0, avg_unit_price=12.5,
            avg_basket_size=1.0, active_months=1, shopping_hour_mean=13.0,
            weekend_purchase_ratio=1.0, dominant_country="Germany", customer_lifespan_days=0,
            recency_days=0, spend_segment="High", frequency_segment="Rare",
            recency_segment="Fresh"),
    5: dict(order_count=1, total_quantity=1, total_spend=0.001, avg_unit_price=0.001,
            avg_basket_size=1.0, active_months=1, shopping_hour_mean=8.0,
            weekend_purchase_ratio=0.0, dominant_country="United Kingdom",
            customer_lifespan_days=0, recency_days=279, spend_segment="Low",
            frequency_segment="Rare", recency_segment="Dormant"),
}


def landed(spark, files):
    rows = [(p, None, len(b), bytearray(b)) for p, b in files.items()]
    return spark.createDataFrame(
        rows, "path string, modification_time timestamp, length bigint, content binary")


def test_five_equal_values_split_two_one_two(spark):
    df = spark.createDataFrame([(i, 7.0) for i in range(1, 6)], "CustomerID long, v double")
    banded = ranking.with_quantile_band(df, "v", "band", ("1", "2", "3"))
    assert [r["band"] for r in banded.orderBy("CustomerID").collect()] == \
        ["1", "1", "2", "3", "3"]


def test_one_customer_cannot_be_banded(spark):
    df = spark.createDataFrame([(1, 7.0)], "CustomerID long, v double")
    with pytest.raises(Exception):
        ranking.with_quantile_band(df, "v", "band", ("1", "2", "3")).collect()


def test_population_z_scores(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 3.0, 5.0)],
                               "CustomerID long, a double, b double")
    model = reduction.fit_feature_model(df, ("a", "b"), components=2)
    rows = reduction.with_scaled(df, model).orderBy("CustomerID").collect()
    assert [round(r["scaled_a"], 6) for r in rows] == [-1.224745, 0.0, 1.224745]
    assert [r["scaled_b"] for r in rows] == [0.0, 0.0, 0.0]


def test_principal_axes_of_centred_points(spark):
    pts = [(3, 0, 0), (-3, 0, 0), (0, 2, 0), (0, -2, 0), (0, 0, 1), (0, 0, -1)]
    df = spark.createDataFrame([(i, float(x), float(y), float(z)) for i, (x, y, z)
                                in enumerate(pts)], "CustomerID long, x double, y double, z double")
    model = reduction.fit_feature_model(df, ("x", "y", "z"), components=3, standardize=False)
    ratios = model.explained_variance_ratio[:3]
    assert [round(r, 9) for r in ratios] == [round(9 / 14, 9), round(4 / 14, 9), round(1 / 14, 9)]
    scored = reduction.with_scores(reduction.with_scaled(df, model), model)
    for r in scored.collect():
        assert (round(r["pca_1"], 9), round(r["pca_2"], 9), round(r["pca_3"], 9)) == \
            (r["x"], r["y"], r["z"])


def test_kmeans_tight_groups(spark):
    rows = []
    centres = [((0.0, 0.0, 0.0), 30), ((100.0, 0.0, 0.0), 20), ((0.0, 100.0, 0.0), 10)]
    cid = 0
    for (x, y, z), n in centres:
        for i in range(n):
            cid += 1
            rows.append((cid, x + (i % 3) * 0.01, y + (i % 5) * 0.01, z + (i % 2) * 0.01))
    df = spark.createDataFrame(rows, "CustomerID long, pca_1 double, pca_2 double, pca_3 double")
    fit = fit_kmeans(df)
    clustered = with_clusters(df, fit)
    sizes = {r["cluster"]: r["customers"] for r in summaries.cluster_sizes(clustered).collect()}
    assert sizes == {0: 30, 1: 20, 2: 10}


def test_box_and_outliers(spark):
    df = spark.createDataFrame([(i + 1, "Low", v) for i, v in enumerate([1, 2, 3, 10])],
                               "CustomerID long, spend_segment string, order_count long")
    box = distributions.order_count_box(df).first()
    assert (box["q1"], box["median"], box["q3"]) == (1.75, 2.5, 4.75)
    assert (box["whisker_low"], box["whisker_high"]) == (1.0, 4.75)
    outliers = [tuple(r) for r in distributions.order_count_outliers(df).collect()]
    assert outliers == [("Low", 4, 10)]


def test_constant_spend_histogram(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0)], "CustomerID long, total_spend double")
    rows = distributions.spend_histogram(df).collect()
    assert rows[0]["lower"] == 4.5 and math.isclose(rows[-1]["upper"], 5.5)
    assert sum(r["customers"] for r in rows) == 2
