"""Current customer versions and their cleaned form."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletscope.functions import vocab
from walletscope.functions.cleaning import canonical_spelling

CUSTOMER_KEY = "customer_id"
VERSION_COLUMN = "updated_at"


def latest_customers(versions: DataFrame, key: str = CUSTOMER_KEY, version: str = VERSION_COLUMN,
                     columns: list[str] | None = None) -> DataFrame:
    """One row per customer: the version with the largest ``updated_at``.

    Rows sharing key and version are identical copies, so any of them may be
    kept.  Written as an aggregate (``max_by`` for each column) rather than a
    ranking window: it combines map-side, so a customer with many versions never
    lands whole in one sort buffer, and the optimizer drops the columns that
    nobody reads, down to the Parquet scan.  ``columns`` limits them by name;
    as all of these are read, they are then kept as one value, which is faster.
    """
    if columns is not None:
        others = [c for c in columns if c not in (key, version)]
        latest = versions.groupBy(key).agg(F.max(version).alias(version), F.max_by(F.struct(*others), version).alias("_latest")) if others else versions.groupBy(key).agg(F.max(version).alias(version))
        return latest.select(key, version, *(F.col("_latest")[c].alias(c) for c in others))
    return versions.groupBy(key).agg(*[
        (F.max(version) if c == version else F.max_by(c, version)).alias(c) for c in versions.columns if c != key
    ])


def first_and_latest(versions: DataFrame, columns: list[str], key: str = CUSTOMER_KEY, version: str = VERSION_COLUMN) -> DataFrame:
    """One row per customer from one aggregate: ``columns`` of its latest version, and as ``first_...`` of its earliest."""
    record = F.struct(*columns)  # one value for each version is faster than one for each column
    both = versions.groupBy(key).agg(F.max_by(record, version).alias("_latest"), F.min_by(record, version).alias("_first"))
    return both.select(key, *(F.col("_latest")[c].alias(c) for c in columns), *(F.col("_first")[c].alias(f"first_{c}") for c in columns))


@dataclass(frozen=True)
class Geography:
    """The regions, few by nature, as lists, and the cities, any number of them, as a table to join."""

    regions: list[str]
    rural_regions: list[str]
    cities: DataFrame  # city_key (lower-case), known_city, home_region: one row per city


def load_geography(region_cities: DataFrame) -> Geography:
    regions = region_cities.groupBy("region").agg(F.max("rural").alias("rural")).orderBy("region").collect()
    cities = region_cities.groupBy(F.lower("city").alias("city_key")).agg(F.min("city").alias("known_city"), F.min_by("region", "city").alias("home_region"))
    return Geography([r.region for r in regions], [r.region for r in regions if r.rural], cities)


def clean_text_columns(customers: DataFrame, geo: Geography) -> DataFrame:
    """Trim text; gender, region, city and device take their canonical spelling.

    Matching ignores case.  Unrecognised values keep their trimmed text.  The
    free-text ``referral_note`` is left as stored.
    """
    canon = {
        "gender": vocab.GENDERS,
        "device": vocab.DEVICES,
        "region": geo.regions,
    }
    fields = customers.schema.fields
    if "city" in customers.columns:
        customers = customers.join(geo.cities.select("city_key", "known_city"), F.lower(F.trim("city")) == F.col("city_key"), "left")
    exprs = []
    for field in fields:
        name = field.name
        if name == "city":
            exprs.append(F.coalesce("known_city", F.trim("city")).alias(name))
        elif name in canon:
            exprs.append(canonical_spelling(F.col(name), canon[name]).alias(name))
        elif field.dataType.simpleString() == "string" and name != "referral_note":
            exprs.append(F.trim(F.col(name)).alias(name))
        else:
            exprs.append(F.col(name))
    return customers.select(*exprs)


def is_rural_region(region: Column, geo: Geography) -> Column:
    """True when the (cleaned) region is one of the rural regions."""
    return F.lower(F.trim(region)).isin([r.lower() for r in geo.rural_regions])
