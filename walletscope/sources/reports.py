"""Merchant category reports: canonical categories, current reports, monthly series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletscope.functions import vocab
from walletscope.functions.cleaning import known_spelling

REPORT_KEY = ["merchant_id", "category", "report_month"]


def with_canonical_category(reports: DataFrame, categories: list[str] = vocab.SPEND_CATEGORIES) -> DataFrame:
    """Trim and match the category ignoring case; unknown or NULL categories become NULL."""
    return reports.withColumn("category", known_spelling(F.col("category"), categories))


def current_reports(reports: DataFrame, categories: list[str] = vocab.SPEND_CATEGORIES) -> DataFrame:
    """The valid report per (merchant_id, category, report_month).

    The latest ``reported_at`` wins, ties by the larger ``report_id``.
    Reports whose category is NULL or unknown are dropped (see
    :func:`quarantined_reports`).  Written as a hash aggregate with
    ``max_by`` on a (reported_at, report_id) struct, which combines map-side.
    """
    canon = with_canonical_category(reports, categories).where(F.col("category").isNotNull())
    others = [c for c in canon.columns if c not in REPORT_KEY]
    order = F.struct(F.col("reported_at"), F.col("report_id"))
    return canon.groupBy(*REPORT_KEY).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), order).alias("_r")
    ).select(*REPORT_KEY, *[F.col(f"_r.{c}").alias(c) for c in others])


def quarantined_reports(reports: DataFrame, categories: list[str] = vocab.SPEND_CATEGORIES) -> DataFrame:
    """Reports whose category is NULL or not one of ``categories``, with a reason."""
    canon = with_canonical_category(reports, categories)
    raw = reports.select("report_id", F.col("category").alias("raw_category"))
    bad = canon.where(F.col("category").isNull()).select("report_id")
    return bad.join(raw, "report_id").select(
        "report_id", "raw_category",
        F.when(F.col("raw_category").isNull(), "null_category").otherwise("unknown_category").alias("reason"),
    )


def monthly_series(current: DataFrame, keys: list[str] = ("category",)) -> DataFrame:
    """Per key and report month: summed counts and amounts (0 if all NULL) and merchant count."""
    keys = list(keys)
    return current.groupBy(*keys, "report_month").agg(
        F.coalesce(F.sum("txn_count"), F.lit(0)).cast("long").alias("txn_count"),
        F.coalesce(F.sum("txn_amount"), F.lit(0.0)).alias("txn_amount"),
        F.count_distinct("merchant_id").alias("merchants"),
    )
