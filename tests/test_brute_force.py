"""Queries without reference SQL, checked against brute-force computations."""

import io
import json
import os
import zipfile

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from basketry import jobs, tables
from basketry.functions.values import MISSING_TOKENS
from basketry.operators import reduction
from basketry.operators.cleaning import REQUIRED_COLUMNS
from basketry.plans.features import customer_profiles


def _pandas_frame(name: str, data: bytes) -> pd.DataFrame | None:
    lower = name.lower()
    if lower.endswith((".csv", ".tsv")):
        return pd.read_csv(io.BytesIO(data), sep="," if lower.endswith(".csv") else "\t",
                           dtype=str, keep_default_na=False, encoding="utf-8-sig")
    if lower.endswith(".json"):
        doc = json.loads(data.decode("utf-8"), parse_float=str, parse_int=str)
        if isinstance(doc, list):
            return pd.DataFrame(doc)
        cols = {k: (dict(enumerate(v)) if isinstance(v, list) else
                    {int(a): b for a, b in v.items()}) for k, v in doc.items()}
        return pd.DataFrame(cols).sort_index()
    return None


def _expected_texts(tables_dir: str) -> dict:
    """Raw texts of the eight columns per (source, row_no), decoded with pandas."""
    out = {}
    for path, content in pq.read_table(os.path.join(tables_dir, "landing_files.parquet"),
                                       columns=["path", "content"]).to_pylist():
        name, data = path, content
        if path.lower().endswith(".zip"):
            continue
        frame = _pandas_frame(name, data)
        if frame is None or not set(REQUIRED_COLUMNS) <= set(frame.columns):
            continue
        for i, rec in enumerate(frame[list(REQUIRED_COLUMNS)].itertuples(index=False), start=1):
            vals = [None if (v is None or (isinstance(v, float) and np.isnan(v)) or v == "" or
                             v in MISSING_TOKENS) else str(v) for v in rec]
            out[(path, i)] = vals
    return out


def test_text_scans_match_pandas(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.1")
    want = _expected_texts(tables_dir)
    got = {}
    for reader in ("csv", "tsv", "json"):
        for r in jobs.__dict__[f"scan_{reader}"](spark, tables_dir).collect():
            got[(r["path"], r["row_no"])] = r
    assert set(want) <= set(got)
    for key, vals in want.items():
        row = got[key]
        for col, text in zip(REQUIRED_COLUMNS, vals):
            have = row[col]
            if col in ("UnitPrice", "CustomerID"):
                assert have == (float(text) if text is not None else None) or \
                    (have is None and text is not None), (key, col, have, text)
            elif col == "Quantity":
                assert have == (int(text) if text is not None and text.lstrip("+-").isdigit()
                                else None), (key, col, have, text)
            else:
                assert have == text, (key, col, have, text)


def test_zip_members_match_zipfile(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.1")
    got = {r["path"]: r["member"] for r in jobs.zip_select_member(spark, tables_dir).collect()}
    for path, content in pq.read_table(os.path.join(tables_dir, "landing_files.parquet"),
                                       columns=["path", "content"]).to_pylist():
        if not path.lower().endswith(".zip"):
            continue
        names = zipfile.ZipFile(io.BytesIO(content)).namelist()
        prefs = (".xlsx", ".xls", ".csv", ".tsv", ".json")
        cands = [(next(i for i, e in enumerate(prefs) if n.lower().endswith(e)), len(n), p, n)
                 for p, n in enumerate(names)
                 if not n.endswith("/") and n.lower().endswith(prefs)]
        assert got[path] == (min(cands)[3] if cands else None)


def test_principal_axes_match_numpy(spark, small_dir):
    profiles = customer_profiles(tables.invoice_lines(spark, small_dir))
    model = reduction.fit_feature_model(profiles)
    x = profiles.select(*reduction.MODEL_FEATURES).toPandas().to_numpy(dtype=float)
    sd = x.std(axis=0)
    z = (x - x.mean(axis=0)) / np.where(sd == 0, 1.0, sd)
    values, vectors = np.linalg.eigh(np.cov(z, rowvar=False, bias=True))
    order = np.argsort(values)[::-1]
    for i in range(3):
        axis = vectors[:, order[i]]
        axis = axis * np.sign(axis[np.argmax(np.abs(axis))])
        assert np.allclose(axis, model.axes[i], atol=1e-8)
    ratios = values[order][:3] / values.sum()
    assert np.allclose(ratios, model.explained_variance_ratio[:3], atol=1e-10)


def test_approximations_within_stated_error(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.1")
    profiles = customer_profiles(tables.invoice_lines(spark, tables_dir)).cache()
    n = profiles.count()
    orders = np.sort(np.array([r[0] for r in profiles.select("order_count").collect()]))
    median = jobs.approx_median_orders(spark, tables_dir).first()["median_orders"]
    ranks = np.nonzero(orders == median)[0] + 1
    assert len(ranks) and np.min(np.abs(ranks - n / 2)) <= 0.01 * n
    spend = np.sort(np.array([r[0] for r in profiles.select("total_spend").collect()]))
    deciles = jobs.approx_spend_deciles(spark, tables_dir).orderBy("p").collect()
    assert [round(r["p"], 1) for r in deciles] == [round(0.1 * i, 1) for i in range(1, 10)]
    assert all(a["spend"] <= b["spend"] for a, b in zip(deciles, deciles[1:]))
    for r in deciles:
        ranks = np.nonzero(np.isclose(spend, r["spend"]))[0] + 1
        assert len(ranks) and np.min(np.abs(ranks - r["p"] * n)) <= 0.01 * n
    approx = {r["Country"]: r["customers"] for r in
              jobs.approx_customers_by_country(spark, tables_dir).collect()}
    exact = {r["Country"]: r["n"] for r in jobs.clean_transactions(spark, tables_dir)
             .filter(F.col("Country").isNotNull()).groupBy("Country")
             .agg(F.count_distinct("CustomerID").alias("n")).collect()}
    assert set(approx) == set(exact)
    for country, value in exact.items():
        if value < 100:
            assert approx[country] == value
        else:
            assert abs(approx[country] - value) <= 0.05 * value
