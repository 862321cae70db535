"""Jobs around the stored segment model, against plain-Python scoring with the stored numbers."""

from __future__ import annotations

import numpy as np
import pytest
from walletscope.operators import features
from walletscope.plans.trends import city_category_growth
from walletscope.sources.customers import first_and_latest


def nearest_segment(spark, model_dir):
    """A function from a record to the name of its segment."""
    model, extra = features.load_model(spark, model_dir)
    codes = {(r.feature, r.value): r.code for r in model.codes.collect()}
    centres = np.array(extra["centres"])

    def place(record):
        x = []
        for f in model.features:
            v = record[f]
            v = codes.get((f, "nan" if v is None else v), -1) if f in model.text else model.medians[f] if v is None else v
            x.append((float(v) - model.means[f]) / model.sds[f] if model.sds[f] else 0.0)
        return extra["names"][str(int(((centres - np.array(x)) ** 2).sum(1).argmin()))]

    return place


def test_first_and_latest_versions_are_kept_as_one_value_each(spark):
    versions = spark.createDataFrame([(1, 10, "a", 5), (1, 30, None, 7), (1, 20, "b", None), (2, 10, "c", 1)], "customer_id long, updated_at long, device string, age int")
    found = first_and_latest(versions, ["device", "age"])
    assert {tuple(r) for r in found.collect()} == {(1, None, 7, "a", 5), (2, "c", 1, "c", 1)}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("max_by(") == 1
