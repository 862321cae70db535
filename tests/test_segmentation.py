"""Model invariants: encoding, scaling, k-means, PCA, silhouette, segment naming (points made up for the test)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from walletscope.functions import vocab
from walletscope.operators import features as feat
from walletscope.operators import naming, pca


def vectors_frame(spark, points, clusters):
    rows = [(i, int(c), [float(x) for x in p]) for i, (p, c) in enumerate(zip(points, clusters))]
    return spark.createDataFrame(rows, "customer_id long, cluster int, features array<double>")


def brute_silhouette(points, clusters):
    pts = np.asarray(points, dtype=float)
    lab = np.asarray(clusters)
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1))
    scores = []
    for i in range(len(pts)):
        own = lab == lab[i]
        if own.sum() == 1:
            scores.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        scores.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(scores))


def test_label_codes_follow_code_point_order(spark):
    df = spark.createDataFrame([(1, "iOS"), (2, "KaiOS"), (3, "Android"), (4, None)], "customer_id long, device string")
    model = feat.fit_feature_model(df, ["device"])
    got = {r["customer_id"]: r["code"] for r in feat.label_codes(df, model).collect()}
    # Upper case sorts before lower case, and a missing value is the text "nan".
    assert got == {1: 2, 2: 1, 3: 0, 4: 3}


def test_standardisation_uses_population_sd(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 3.0, 5.0)], "customer_id long, x double, k double")
    model = feat.fit_feature_model(df, ["x", "k"])
    got = {(r["customer_id"], r["feature"]): r["z"] for r in feat.standardized_long(df, model).collect()}
    assert got == {(1, "x"): -1.0, (2, "x"): 1.0, (1, "k"): 0.0, (2, "k"): 0.0}


def test_missing_numbers_take_the_median(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, 4.0), (4, 10.0)], "customer_id long, x double")
    model = feat.fit_feature_model(df, ["x"])
    assert model.medians["x"] == 4.0


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(200, 3)) @ np.array([[2.0, 0.5, 0.0], [0.0, 1.0, 0.3], [0.0, 0.0, 0.2]])
    x = (x - x.mean(0)) / x.std(0)
    df = vectors_frame(spark, x, [0] * 200)
    model = pca.fit_pca(df)
    vals, vecs = np.linalg.eigh(np.cov(x.T))
    order = np.argsort(vals)[::-1]
    ratios = vals[order] / vals.sum()
    assert np.allclose(model.ratios, ratios[:2], atol=1e-9)
    for j in range(2):
        v = vecs[:, order[j]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert np.allclose(model.components[j], v, atol=1e-6)


def test_pca_two_features_ratio_law(spark):
    rng = np.random.default_rng(5)
    a = rng.normal(size=300)
    b = 0.6 * a + rng.normal(size=300)
    x = np.column_stack([a, b])
    x = (x - x.mean(0)) / x.std(0)
    r = abs(np.corrcoef(x.T)[0, 1])
    model = pca.fit_pca(vectors_frame(spark, x, [0] * 300))
    assert np.allclose(model.ratios, [(1 + r) / 2, (1 - r) / 2], atol=1e-9)


def test_naming_rules_are_strict_and_ordered(spark):
    medians = spark.createDataFrame(
        [(0, 40.0, 80000.0, 41.0, "Coast"), (1, 25.0, 90000.0, 50.0, "Coast"), (2, 25.0, 31000.0, 10.0, "Coast"),
         (3, 45.0, 20000.0, 10.0, "Hills"), (4, 60.0, 20000.0, 10.0, "Coast"), (5, None, None, None, None)],
        "cluster int, median_age double, median_income double, median_transactions double, modal_region string")
    got = {r[0]: r[1] for r in naming.name_segments(medians, ["Hills"]).collect()}
    assert got == {0: vocab.DEFAULT_SEGMENT, 1: vocab.HIGH_VALUE, 2: vocab.YOUNG_PROFESSIONALS,
                   3: vocab.RURAL_REMITTANCE, 4: vocab.SENIOR_SAVERS, 5: vocab.DEFAULT_SEGMENT}


def test_dedupe_appends_cluster_id(spark):
    named = spark.createDataFrame([(0, "X"), (1, "Y"), (2, "X")], "cluster int, base_name string")
    got = {r[0]: r[1] for r in naming.dedupe_segment_names(named).collect()}
    assert got == {0: "X", 1: "Y", 2: "X #2"}


def test_campaign_falls_back_to_catalogue_position(spark):
    catalogue = spark.createDataFrame(
        [(s, f"ch{i}", f"msg{i}", f"cta{i}", 10 + i) for i, s in enumerate(vocab.CAMPAIGN_ORDER)],
        "segment string, channel string, message string, cta string, budget_pct int")
    names = spark.createDataFrame([(0, "Senior Savers #0"), (7, "Mystery")], "cluster int, segment_name string")
    got = {r["cluster"]: r["channel"] for r in naming.campaign_lookup(names, catalogue).collect()}
    assert got == {0: "ch3", 7: "ch2"}
    assert naming.campaign_lookup(names, catalogue).where(F.col("budget_pct").isNull()).count() == 0
