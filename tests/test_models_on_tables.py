"""Model jobs on the real tables against brute-force NumPy over DuckDB-standardised features."""

from __future__ import annotations

import numpy as np
import pytest

from tests.conftest import duck_rows
from walletscope.plans import segmentation


@pytest.fixture(scope="module")
def standardised(tables):
    """customer ids (sorted) and the z-score matrix in feature order, computed by DuckDB."""
    _, rows = duck_rows(segmentation.STANDARDIZE_FEATURES_SQL, tables)
    order = {f: i for i, f in enumerate(segmentation.FEATURE_ORDER)}
    ids = sorted({r[0] for r in rows})
    index = {c: i for i, c in enumerate(ids)}
    z = np.zeros((len(ids), len(order)))
    for cid, feature, value in rows:
        z[index[cid], order[feature]] = value
    return np.array(ids), z


def test_pca_matches_numpy_on_tables(spark, tables, standardised):
    ids, z = standardised
    vals, vecs = np.linalg.eigh(np.cov(z.T, bias=True))
    top = np.argsort(vals)[::-1][:2]
    ratios = [r["ratio"] for r in segmentation.pca_explained_variance(spark, tables).orderBy("component").collect()]
    assert np.allclose(ratios, vals[top] / vals.sum(), atol=1e-9)
    comps = []
    for j in top:
        v = vecs[:, j]
        comps.append(v if v[np.argmax(np.abs(v))] > 0 else -v)
    expected = z @ np.column_stack(comps)
    got = segmentation.pca_project(spark, tables).toPandas().sort_values("customer_id")
    assert (got["customer_id"].to_numpy() == ids).all()
    assert np.allclose(got[["pca_x", "pca_y"]].to_numpy(), expected, atol=1e-6)


def numpy_lloyd(z, centres, rounds):
    centres = centres.copy()
    for _ in range(rounds + 1):
        d = ((z[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
        labels = d.argmin(1)  # the lowest index on ties
        if _ == rounds:
            return labels
        for c in range(len(centres)):
            if (labels == c).any():
                centres[c] = z[labels == c].mean(0)


def test_fixed_start_kmeans_matches_numpy(spark, tables, standardised):
    ids, z = standardised
    expected = numpy_lloyd(z, z[:5].copy(), 20)  # ids are sorted, so the first five start
    got = segmentation.kmeans_fixed_start(spark, tables).toPandas().sort_values("customer_id")
    assert (got["customer_id"].to_numpy() == ids).all()
    assert (got["cluster"].to_numpy() == expected).mean() > 0.999


def test_kmeans_cluster_laws_on_tables(spark, tables, standardised):
    ids, z = standardised
    got = segmentation.kmeans_cluster(spark, tables, k=5, starts=3).toPandas().sort_values("customer_id")
    assert (got["customer_id"].to_numpy() == ids).all()
    labels = got["cluster"].to_numpy()
    assert sorted(set(labels)) == [0, 1, 2, 3, 4]  # every cluster non-empty
    means = np.array([z[labels == c].mean(0) for c in range(5)])
    d = ((z[:, None, :] - means[None, :, :]) ** 2).sum(-1)
    assert (d[np.arange(len(z)), labels] <= d.min(1) + 1e-9).mean() > 0.999  # nearest own mean
    assert [list(m) for m in means] == sorted(list(m) for m in means)  # numbered by sorted means
