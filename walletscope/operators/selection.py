"""Filters, feature choice and the column statistics they need.

Data-dependent schema decisions (which features vary, which numeric columns
are constant) are taken from one aggregate row per call: ``min != max`` per
column instead of a distinct count, so the job is a single map-side-combined
aggregate whatever the table size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from walletscope.functions import vocab
from walletscope.session import ship_package

MOMENTS = T.StructType([T.StructField("col_a", T.StringType()), T.StructField("col_b", T.StringType()), T.StructField("n", T.LongType())])
for _name in ("x", "y", "xx", "yy", "xy", "x_min", "x_max", "y_min", "y_max"):
    MOMENTS.add(_name, T.DoubleType())


class SegmentationRefused(ValueError):
    """Raised when there are too few customers or features to cluster."""


def filter_domains(customers: DataFrame) -> DataFrame:
    """The filter choices: sorted distinct non-null regions and the stored age range."""
    return customers.agg(
        F.sort_array(F.collect_set("region")).alias("regions"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
    )


def filter_regions(customers: DataFrame, regions: list[str] | None) -> DataFrame:
    """Customers in ``regions``, whatever the case and outer spaces; an empty or missing list keeps everyone."""
    if not regions:
        return customers
    return customers.where(F.lower(F.trim("region")).isin([r.strip().lower() for r in regions]))


def filter_age_range(customers: DataFrame, lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Customers with lo <= age <= hi; a NULL age never matches a bound."""
    out = customers
    if lo is not None:
        out = out.where(F.col("age") >= F.lit(lo))
    if hi is not None:
        out = out.where(F.col("age") <= F.lit(hi))
    return out


def varies(col: str):
    """True when the non-null values of ``col`` are not all equal (NULL-safe)."""
    return F.coalesce(F.min(col) != F.max(col), F.lit(False))


def column_stats(customers: DataFrame, columns: list[str]) -> dict:
    """One aggregate job: row count and whether each column varies."""
    row = customers.agg(
        F.count(F.lit(1)).alias("_rows"), *[varies(c).alias(c) for c in columns]
    ).first()
    return row.asDict()


def choose_features(
    customers: DataFrame,
    groups: list[str] | None = None,
    min_customers: int = vocab.MIN_CUSTOMERS_TO_CLUSTER,
    min_features: int = vocab.MIN_FEATURES,
) -> list[str]:
    """Clustering features of the chosen groups, in group order.

    ``region``, ``lifestyle`` and ``device`` count only if they vary.  Raises
    :class:`SegmentationRefused` with fewer than ``min_features`` features or
    fewer than ``min_customers`` customers.
    """
    chosen_groups = [g for g, _ in vocab.FEATURE_GROUPS] if groups is None else list(groups)
    candidates = [c for g, cols in vocab.FEATURE_GROUPS if g in chosen_groups for c in cols if c in customers.columns]
    must_vary = [c for c in candidates if c in vocab.MUST_VARY]
    stats = column_stats(customers, must_vary)
    features = [c for c in candidates if c not in vocab.MUST_VARY or stats[c]]
    if stats["_rows"] < min_customers:
        raise SegmentationRefused(f"need at least {min_customers} customers to cluster, got {stats['_rows']}")
    if len(features) < min_features:
        raise SegmentationRefused(f"need at least {min_features} features to cluster, got {features}")
    return features


def names_frame(spark: SparkSession, names: list[str], name_col: str) -> DataFrame:
    """A small (name, ordinal) frame from a list of column names."""
    schema = T.StructType([T.StructField(name_col, T.StringType()), T.StructField("ordinal", T.IntegerType())])
    return spark.createDataFrame([(n, i) for i, n in enumerate(names)], schema)


def select_features(customers: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """The chosen clustering features as rows (feature, ordinal)."""
    return names_frame(customers.sparkSession, choose_features(customers, groups), "feature")


def varying_numeric_list(
    df: DataFrame, cap: int = 12, exclude: tuple[str, ...] = ("customer_id", "cluster", "pca_x", "pca_y")
) -> list[str]:
    """Non-constant numeric columns in table order, at most ``cap``."""
    numeric = [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in exclude
    ]
    if not numeric:
        return []
    stats = column_stats(df, numeric)
    return [c for c in numeric if stats[c]][:cap]


def varying_numeric_columns(df: DataFrame, cap: int = 12) -> DataFrame:
    return names_frame(df.sparkSession, varying_numeric_list(df, cap), "column_name")


def _pair_moments(columns: list[str], centres: list[float]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums over a task's rows for every two columns, of the rows where both have a value; values are taken from their column's centre."""
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = [batch.column(i).is_valid().to_numpy(zero_copy_only=False) for i in range(len(columns))]
            values = [batch.column(i).to_numpy(zero_copy_only=False) - centre for i, centre in enumerate(centres)]
            found = []
            for i, j in pairs:
                both = known[i] & known[j]
                x, y = values[i][both], values[j][both]
                if len(x):
                    found.append((columns[i], columns[j], len(x), x.sum(), y.sum(), x @ x, y @ y, x @ y, x.min(), x.max(), y.min(), y.max()))
            yield pa.RecordBatch.from_pylist([dict(zip(MOMENTS.names, row)) for row in found], to_arrow_schema(MOMENTS))

    return run


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``columns`` over pairwise non-null rows.

    One pass sums up the products of all pairs; r is NULL with fewer than two rows
    or a single value on either side.
    """
    ship_package(df.sparkSession)
    numbers = df.select(*(F.col(c).cast("double").alias(c) for c in columns))
    # Products of values near 0 keep their digits when the means are taken off.
    centres = [float(m or 0.0) for m in numbers.agg(*(F.avg(c) for c in columns)).first()]
    sums = [F.sum(c).alias(c) for c in ("n", "x", "y", "xx", "yy", "xy")]
    ends = [F.min("x_min").alias("x_min"), F.max("x_max").alias("x_max"), F.min("y_min").alias("y_min"), F.max("y_max").alias("y_max")]
    pairs = numbers.mapInArrow(_pair_moments(columns, centres), MOMENTS).groupBy("col_a", "col_b").agg(*sums, *ends)
    varies = (F.col("n") >= 2) & (F.col("x_min") != F.col("x_max")) & (F.col("y_min") != F.col("y_max"))
    spread = F.sqrt((F.col("xx") - F.col("x") * F.col("x") / F.col("n")) * (F.col("yy") - F.col("y") * F.col("y") / F.col("n")))
    r = F.when(varies, F.try_divide(F.col("xy") - F.col("x") * F.col("y") / F.col("n"), spread))
    # r of a column with itself is 1 where defined; clamp rounding noise to [-1, 1].
    known = pairs.select("col_a", "col_b", F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))).alias("r"))
    order = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b")) for i, a in enumerate(columns) for b in columns[i:]]
    every = df.sparkSession.range(1).select(F.inline(F.array(*order))).join(known, ["col_a", "col_b"], "left")
    return every.unionByName(every.where("col_a != col_b").select(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "r"))
