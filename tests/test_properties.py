"""Property checks over small generated tables, and the stored feature model."""

from __future__ import annotations
from hypothesis import strategies as st
from walletscope.operators import features as feat

rows_strategy = st.lists(
    st.tuples(st.integers(0, 4), st.sampled_from(["Male", "Female", "Non-binary", None])),
    min_size=1, max_size=60,
)


def test_stored_model_scores_unseen_values_and_missing_numbers(spark, tmp_path):
    df = spark.createDataFrame([(1, "iOS", 1.0), (2, "Android", 3.0), (3, "Android", None)],
                               "customer_id long, device string, x double")
    model = feat.fit_feature_model(df, ["device", "x"])
    path = str(tmp_path / "model")
    feat.save_model(spark, model, path, {"centres": [[0.0, 0.0]]})
    loaded, extra = feat.load_model(spark, path)
    assert sorted(map(tuple, loaded.codes.collect())) == [("device", "Android", 0), ("device", "iOS", 1)]
    assert (loaded.medians, loaded.means, loaded.sds) == (model.medians, model.means, model.sds) and extra == {"centres": [[0.0, 0.0]]}
    new = spark.createDataFrame([(9, "KaiOS", None)], "customer_id long, device string, x double")
    row = loaded.encoded(new).select(loaded.raw("device").alias("code"), loaded.raw("x").alias("x")).first()
    assert row["code"] == -1.0 and row["x"] == loaded.medians["x"] == 2.0
