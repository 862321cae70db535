"""Two-component PCA of standardised customer vectors.

MLlib's ``PCA`` computes the covariance matrix with one distributed
aggregate and decomposes the d x d result on the Spark driver; the loadings
(d x 2) are then applied as column expressions, so projecting the customers
is a narrow, codegen-friendly ``select``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class PcaModel:
    components: list[list[float]]  # one list of d loadings per component
    ratios: list[float]


def fit_pca(vectors: DataFrame, k: int = 2, features: str = "features") -> PcaModel:
    """Top-``k`` components, each signed so its largest-magnitude loading is positive."""
    dim = len(vectors.select(features).first()[0])
    kk = min(k, dim)
    model = PCA(k=kk, inputCol="v", outputCol="p").fit(vectors.select(array_to_vector(F.col(features)).alias("v")))
    pc = model.pc.toArray()  # d x k
    comps = []
    for j in range(kk):
        col = [float(x) for x in pc[:, j]]
        lead = max(range(dim), key=lambda i: (abs(col[i]), -i))
        if col[lead] < 0:
            col = [-x for x in col]
        comps.append(col)
    ratios = [float(x) for x in model.explainedVariance.toArray()]
    while len(comps) < k:
        comps.append([0.0] * dim)
        ratios.append(0.0)
    return PcaModel(comps, ratios)


def project(model: PcaModel, features: str = "features") -> list[Column]:
    """Dot products of the vector with each component."""
    vec = F.col(features)
    out = []
    for comp in model.components:
        expr = None
        for j, w in enumerate(comp):
            term = vec[j] * F.lit(w)
            expr = term if expr is None else expr + term
        out.append(expr)
    return out


def pca_project(vectors: DataFrame, model: PcaModel, features: str = "features") -> DataFrame:
    x, y = project(model, features)[:2]
    return vectors.select("customer_id", x.alias("pca_x"), y.alias("pca_y"))
