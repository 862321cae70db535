"""Cluster summaries, segment naming, and the lookups that attach names and campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletscope.functions import vocab
from walletscope.operators.quantiles import exact_medians
from walletscope.session import checked_broadcast

MEDIANS = {"age": "median_age", "monthly_income": "median_income", "monthly_transactions": "median_transactions"}


def cluster_medians(clustered: DataFrame, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Per cluster: median age, income and transactions, and the modal region.

    An exact median is the mean of the two middle values for an even count.
    ``exact=False`` saves a pass over the customers; its rank error is at most
    ``1 / accuracy`` of the count.
    """
    region = F.mode("region", deterministic=True).alias("modal_region")
    if exact:
        medians = exact_medians(clustered, ["cluster"], MEDIANS)
        return clustered.groupBy("cluster").agg(region).join(medians, "cluster", "left").select("cluster", *MEDIANS.values(), "modal_region")
    return clustered.groupBy("cluster").agg(
        *(F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(name) for c, name in MEDIANS.items()), region
    )


def name_segments(
    medians: DataFrame,
    rural_regions: list[str],
    high_value_income: float = 80000.0,
    high_value_transactions: float = 40.0,
    young_age: float = 32.0,
    young_income: float = 30000.0,
    rural_income: float = 25000.0,
    senior_age: float = 50.0,
    within: tuple[str, ...] = (),
) -> DataFrame:
    """Base segment name per cluster from ordered rules over its medians.

    First match wins; every bound is strict and a NULL median fails its test.
    ``within`` names extra key columns (for example an upload id) kept in front.
    """
    age, income, txns = F.col("median_age"), F.col("median_income"), F.col("median_transactions")
    rural = F.col("modal_region").isin(rural_regions)
    base = (
        F.when((income > high_value_income) & (txns > high_value_transactions), vocab.HIGH_VALUE)
        .when((age < young_age) & (income > young_income), vocab.YOUNG_PROFESSIONALS)
        .when(rural & (income < rural_income), vocab.RURAL_REMITTANCE)
        .when(age > senior_age, vocab.SENIOR_SAVERS)
        .otherwise(vocab.DEFAULT_SEGMENT)
    )
    # A NULL comparison inside WHEN is not true, so it falls through as required.
    return medians.select(*within, "cluster", base.alias("base_name"))


def dedupe_segment_names(named: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """The lowest cluster keeps a repeated base name; later ones get ``' #<cluster>'``.

    With ``within`` the names are made unique inside each group of those columns.
    """
    first = F.min("cluster").over(Window.partitionBy(*within, "base_name"))
    name = F.when(F.col("cluster") == first, F.col("base_name")).otherwise(
        F.concat(F.col("base_name"), F.lit(" #"), F.col("cluster").cast("string"))
    )
    return named.select(*within, "cluster", name.alias("segment_name"))


def segment_names(clustered: DataFrame, rural_regions: list[str], exact: bool = True) -> DataFrame:
    """cluster -> unique segment name, from the clustered customers."""
    return dedupe_segment_names(name_segments(cluster_medians(clustered, exact), rural_regions))


def attach_segment_names(clustered: DataFrame, names: DataFrame) -> DataFrame:
    """Many-to-one lookup of ``segment_name`` by cluster; every customer keeps its row.

    ``names`` has one row per cluster, so it is broadcast and the customers
    are not shuffled.
    """
    return clustered.join(F.broadcast(names.select("cluster", "segment_name")), "cluster", "left")


def campaign_lookup(names: DataFrame, catalogue: DataFrame, order: list[str] = vocab.CAMPAIGN_ORDER) -> DataFrame:
    """Campaign per cluster: match the name without its ``' #i'`` suffix, else position ``cluster mod n``.

    The names have one row per cluster and the catalogue is a short list
    (size-checked before it is broadcast), so the names never shuffle.
    """
    cat = catalogue.select(
        "segment", "channel", "message", "cta", "budget_pct",
        (F.array_position(F.array(*[F.lit(s) for s in order]), F.col("segment")) - 1).alias("position"),
    )
    size = F.lit(len(order))
    base = names.select(
        "cluster", "segment_name",
        F.substring_index(F.col("segment_name"), " #", 1).alias("_base"),
        F.pmod(F.col("cluster"), size).alias("_pos"),
    )
    by_name = checked_broadcast(cat).alias("n")
    by_pos = checked_broadcast(cat).alias("p")
    joined = base.join(by_name, F.col("_base") == F.col("n.segment"), "left").join(
        by_pos, F.col("_pos") == F.col("p.position"), "left"
    )

    def pick(c: str):
        return F.when(F.col("n.segment").isNotNull(), F.col(f"n.{c}")).otherwise(F.col(f"p.{c}")).alias(c)

    return joined.select("cluster", "segment_name", pick("channel"), pick("message"), pick("cta"), pick("budget_pct"))
