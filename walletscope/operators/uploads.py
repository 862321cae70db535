"""Normalising uploads of any layout to the canonical customer schema.

Each upload has its own header.  A record is one row with the array of its
fields, and the layout of its upload, one small row, says which position holds
which column, so a record is read in place: no field is spread over rows and
joined back.  Nothing about one upload's layout is compiled into the plan, so any
number of uploads with any headers run in one job.

Steps, in the order the normaliser applies them:

1. alias_columns: normalise headers and map them to canonical names;
2. age_from_birth_year: derive age where only a birth year is given;
3. sum_purchase_columns: derive monthly transactions from purchase counts;
4. rescale_annual_income: divide income by 12 where it is clearly annual;
5. fill_default_columns and the derivations of class, balance, churn risk
   and top spend category;
6. coerce_impute_numeric: make the six key numeric columns numeric and
   complete (median fill, or parse with 0 for failures);
7. clip_age.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletscope.functions import vocab
from walletscope.functions.cleaning import clip, income_class, is_decimal_text, parse_number
from walletscope.operators.quantiles import exact_medians

CANONICAL = [
    "age", "gender", "region", "city", "income_class", "monthly_income", "monthly_transactions",
    "avg_transaction_amount", "wallet_balance", "lifestyle", "app_usage_days", "device", "churn_risk",
    "top_category",
]
NUMERIC_OUT = ["age", "monthly_income", "monthly_transactions", "avg_transaction_amount", "wallet_balance",
               "app_usage_days", "churn_risk"]
KEY_NUMERIC = ["age", "monthly_income", "monthly_transactions", "wallet_balance", "app_usage_days", "churn_risk"]
# Constants for absent columns (text of the value); some apply only when a source is absent too.
DEFAULTS = {
    "region": "Unknown", "city": "Unknown", "gender": "Unknown", "lifestyle": "Unknown",
    "device": "Android", "app_usage_days": "15", "monthly_income": "30000", "age": "35",
    "income_class": "C", "wallet_balance": "5000", "churn_risk": "0.5", "top_category": "General",
}
ANNUAL_INCOME_MEDIAN = 200000.0


def normalise_header(header: Column) -> Column:
    return F.regexp_replace(F.lower(F.trim(header)), " ", "_")


def field_catalog(headers: DataFrame, records: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per upload header field with its mapping.

    Columns: upload_id, field_no, header, normalised, target, name, kept,
    numeric, birth_year.  A header normalising to a canonical name claims it
    first; other targets go to the leftmost header aliased to them.
    ``kept`` is false for a later field repeating an earlier field's name.
    ``numeric``: every non-null trimmed value of the field is a decimal number.
    """
    fields = records.select("upload_id", F.posexplode("fields").alias("field_no", "field_value"))
    kinds = fields.groupBy("upload_id", "field_no").agg(
        F.bool_and(F.col("field_value").isNull() | is_decimal_text(F.col("field_value"))).alias("numeric"),
    )
    fields = headers.join(kinds, ["upload_id", "field_no"], "left").select(
        "upload_id", "field_no", "header", F.coalesce(F.col("numeric"), F.lit(True)).alias("numeric")
    )
    al = aliases.select("header_name", "target", "alias_rule")
    canonical = aliases.where(F.col("header_name") == F.col("target")).select(F.col("target").alias("_canon"))
    fields = fields.withColumn("normalised", normalise_header(F.col("header")))
    fields = fields.join(al, fields["normalised"] == al["header_name"], "left").drop("header_name")
    fields = fields.join(canonical, fields["normalised"] == F.col("_canon"), "left")
    rename_target = F.when(F.col("alias_rule") == "rename", F.col("target"))
    fields = fields.select(
        "upload_id", "field_no", "header", "normalised", "numeric",
        rename_target.alias("target"),
        (F.col("alias_rule") == "birth_year").alias("birth_year"),
        F.col("_canon").isNotNull().alias("is_canonical"),
    )
    priority = F.struct(F.when(F.col("is_canonical"), 0).otherwise(1), F.col("field_no"))
    claim = Window.partitionBy("upload_id", "target")
    winner = F.min(priority).over(claim)["field_no"]
    name = F.when(F.col("target").isNotNull() & (winner == F.col("field_no")), F.col("target")).otherwise(
        F.col("normalised")
    )
    named = fields.withColumn("name", name)
    first_of_name = F.min("field_no").over(Window.partitionBy("upload_id", "name"))
    return named.withColumn("kept", first_of_name == F.col("field_no")).withColumn(
        "birth_year", F.coalesce(F.col("birth_year"), F.lit(False))
    ).select("upload_id", "field_no", "header", "normalised", "target", "name", "kept", "numeric", "birth_year",
             "is_canonical")


def upload_layout(catalog: DataFrame) -> DataFrame:
    """Per upload: where its canonical columns are, which are numeric, and what others derive from."""
    kept = catalog.where("kept")
    aggs = [F.min(F.when(F.col("name") == c, F.col("field_no"))).alias(f"at_{c}") for c in CANONICAL]
    aggs += [F.max(F.when(F.col("name") == c, F.col("numeric"))).alias(f"num_{c}") for c in KEY_NUMERIC]
    aggs += [
        F.min(F.when(F.col("birth_year"), F.col("field_no"))).alias("birth_field"),
        F.array_sort(F.collect_list(F.when(F.col("numeric") & (F.col("name").contains("purchase") | F.col("name").contains("num")),
                                           F.col("field_no")))).alias("purchases"),
        F.collect_list(F.when(spend_column(), F.struct("field_no", spend_label(F.col("header")).alias("label")))).alias("spending"),
    ]
    # top_category counts as present if any field (kept or not) carries the name.
    any_top = catalog.groupBy("upload_id").agg(F.max(F.when(F.col("name") == "top_category", F.lit(True))).alias("any_top"))
    out = kept.groupBy("upload_id").agg(*aggs).join(any_top, "upload_id", "left")
    flags = [F.col(f"at_{c}") for c in CANONICAL] + [F.col(f"at_{c}").isNotNull().alias(f"has_{c}") for c in CANONICAL]
    flags += [F.coalesce(F.col(f"num_{c}"), F.lit(False)).alias(f"num_{c}") for c in KEY_NUMERIC]
    flags += [
        "birth_field", "purchases", "spending",
        (F.size("purchases") > 0).alias("has_purchase"), (F.size("spending") > 0).alias("has_spend"),
        F.coalesce("any_top", F.lit(False)).alias("any_top"),
    ]
    layout = out.select("upload_id", *flags)
    return layout.select(
        "*",
        (~F.col("has_age") & F.col("birth_field").isNotNull()).alias("derive_age"),
        (~F.col("has_monthly_transactions") & F.col("has_purchase")).alias("derive_transactions"),
        (~F.col("any_top") & F.col("has_spend")).alias("derive_top_category"),
    )


def spend_column() -> Column:
    """Numeric kept field whose normalised name marks spending (not a canonical column)."""
    n = F.col("normalised")
    return (
        F.col("kept") & F.col("numeric") & ~F.col("is_canonical") & ~F.col("name").isin(CANONICAL)
        & (n.startswith("mnt") | n.contains("spend") | n.contains("amount"))
    )


def spend_label(header: Column) -> Column:
    """Header without Mnt/mnt, underscores as spaces, trimmed; case kept."""
    return F.trim(F.regexp_replace(F.regexp_replace(header, "Mnt|mnt", ""), "_", " "))


def record_values(records: DataFrame, layout: DataFrame, as_of_year: int = 2025) -> DataFrame:
    """One row per record: each canonical column as its upload has it, or as derived from other fields.

    Numeric columns are parsed, failures and absent columns null.  Age is
    ``as_of_year`` less the birth year where only that is given; monthly
    transactions are the sum of the purchase counts (null as 0); the top category
    is the label of the largest spend column, the leftmost on ties.
    """
    def text(field_no: Column) -> Column:
        return F.get("fields", field_no)

    def number(field_no: Column) -> Column:
        return parse_number(text(field_no))

    purchases = F.aggregate("purchases", F.lit(0.0), lambda total, at: total + F.coalesce(number(at), F.lit(0.0)))
    spending = F.transform("spending", lambda s: F.struct(number(s.field_no).alias("amount"), (-s.field_no).alias("place"), s.label.alias("label")))
    derived = {
        "age": F.when(F.col("derive_age"), F.lit(float(as_of_year)) - number(F.col("birth_field"))),
        "monthly_transactions": F.when(F.col("derive_transactions"), purchases),
        "top_category": F.when(F.col("derive_top_category"), F.array_max(F.filter(spending, lambda s: s.amount.isNotNull())).label),
    }

    def column(c: str) -> Column:
        value = F.when(F.col(f"has_{c}"), (number if c in NUMERIC_OUT else text)(F.col(f"at_{c}")))
        return (value.otherwise(derived[c]) if c in derived else value).alias(c)

    return records.join(layout, "upload_id").select("upload_id", "line_no", *(column(c) for c in CANONICAL))


def upload_statistics(values: DataFrame, threshold: float = ANNUAL_INCOME_MEDIAN) -> DataFrame:
    """Per upload: the medians of its numeric columns, its most transactions, and whether its income is annual."""
    medians = exact_medians(values, ["upload_id"], {c: f"median_{c}" for c in KEY_NUMERIC})
    most = values.groupBy("upload_id").agg(F.max("monthly_transactions").alias("most_transactions"))
    return most.join(medians, "upload_id", "left").withColumn("rescaled", F.coalesce(F.col("median_monthly_income") > threshold, F.lit(False)))


def fill_default_columns(layout: DataFrame) -> DataFrame:
    """Per upload, the absent canonical columns that get a constant, and the constant's text."""
    has = {c: F.col(f"has_{c}") for c in CANONICAL}
    age_present = has["age"] | F.col("derive_age")
    txn_present = has["monthly_transactions"] | F.col("derive_transactions")
    rules = [
        ("region", ~has["region"]), ("city", ~has["city"]), ("gender", ~has["gender"]),
        ("lifestyle", ~has["lifestyle"]), ("device", ~has["device"]),
        ("app_usage_days", ~has["app_usage_days"]), ("monthly_income", ~has["monthly_income"]),
        ("age", ~age_present),
        ("income_class", ~has["income_class"] & ~has["monthly_income"]),
        ("wallet_balance", ~has["wallet_balance"] & ~has["monthly_income"]),
        ("churn_risk", ~has["churn_risk"] & ~txn_present),
        ("top_category", ~F.col("any_top") & ~F.col("has_spend")),
    ]
    entries = [F.when(cond, F.struct(F.lit(c).alias("column_name"), F.lit(DEFAULTS[c]).alias("default_value")))
               for c, cond in rules]
    return layout.select("upload_id", F.explode(F.array_compact(F.array(*entries))).alias("d")).select(
        "upload_id", "d.column_name", "d.default_value"
    )


def normalised_customers(values: DataFrame, layout: DataFrame, statistics: DataFrame) -> DataFrame:
    """The 14 canonical columns of every record, the age before clipping.

    A column from the file is completed: if it is numeric in its upload, null
    becomes the upload's median, otherwise what is no number becomes 0.  A column
    that the upload lacks is derived if possible, else it holds a constant.
    """
    monthly = F.when(F.col("rescaled"), F.lit(12.0)).otherwise(F.lit(1.0))
    income = F.col("monthly_income") / monthly
    found = {c: (F.col(c), F.col(f"median_{c}")) for c in KEY_NUMERIC} | {"monthly_income": (income, F.col("median_monthly_income") / monthly)}
    peak = F.when(F.coalesce("most_transactions", F.lit(0.0)) == 0, F.lit(1.0)).otherwise(F.col("most_transactions"))
    has_transactions = F.col("has_monthly_transactions") | F.col("derive_transactions")
    derived = {
        "age": (F.col("derive_age"), F.coalesce("age", "median_age")),
        "monthly_transactions": (F.col("derive_transactions"), F.col("monthly_transactions")),
        "wallet_balance": (F.col("has_monthly_income"), F.coalesce(income, F.lit(0.0)) * 0.08),
        "churn_risk": (has_transactions, F.lit(1.0) - F.coalesce("monthly_transactions", F.lit(0.0)) / peak * 0.7),
        "income_class": (F.col("has_monthly_income"), income_class(income)),
        "top_category": (F.col("derive_top_category"), F.col("top_category")),
    }

    def column(c: str) -> Column:
        value = F.col(c)
        if c in KEY_NUMERIC:
            given, median = found[c]
            value = F.when(F.col(f"num_{c}"), F.coalesce(given, median)).otherwise(F.coalesce(given, F.lit(0.0)))
        # A repeated top_category header counts as present although only one of its fields is kept.
        value = F.when(F.col("any_top") if c == "top_category" else F.col(f"has_{c}"), value)
        if c in derived:
            value = value.when(*derived[c])
        if c in DEFAULTS:
            value = value.otherwise(F.lit(float(DEFAULTS[c]) if c in NUMERIC_OUT else DEFAULTS[c]))
        return value.alias(c)

    return values.join(layout.join(statistics, "upload_id"), "upload_id").select("upload_id", "line_no", *(column(c) for c in CANONICAL))


@dataclass
class UploadSteps:
    """The steps over one set of uploads, each computed when first asked for.

    ``headers`` has a row per header field, ``records`` (upload_id, line_no, fields)
    a row per record.  ``keep`` stores the tables that several steps read.
    """

    headers: DataFrame
    records: DataFrame
    aliases: DataFrame
    as_of_year: int = 2025
    keep: Callable[[DataFrame], DataFrame] = lambda df: df

    @cached_property
    def catalog(self) -> DataFrame:
        return self.keep(field_catalog(self.headers, self.records, self.aliases))

    @cached_property
    def layout(self) -> DataFrame:
        return self.keep(upload_layout(self.catalog))

    @cached_property
    def values(self) -> DataFrame:
        return self.keep(record_values(self.records, self.layout, self.as_of_year))

    @cached_property
    def statistics(self) -> DataFrame:
        return self.keep(upload_statistics(self.values))

    @cached_property
    def unclipped(self) -> DataFrame:
        return normalised_customers(self.values, self.layout, self.statistics)

    @property
    def customers(self) -> DataFrame:
        return self.unclipped.withColumn("age", clip(F.col("age"), vocab.AGE_MIN, vocab.AGE_MAX))

    def derived(self, flag: str, column: str) -> DataFrame:
        """A derived column of the records whose upload has it derived (``flag`` of the layout)."""
        return self.values.join(self.layout.where(flag).select("upload_id"), "upload_id", "left_semi").select("upload_id", "line_no", column)

    def incomes(self) -> DataFrame:
        """Per upload with incomes: their median as given, and whether they are annual."""
        having = self.layout.where("has_monthly_income").select("upload_id")
        return having.join(self.statistics, "upload_id").select("upload_id", F.col("median_monthly_income").alias("income_median"), "rescaled")

    def key_numbers(self) -> DataFrame:
        """The six key numeric columns, one row per record and column that its upload has, derives or holds a constant in."""
        absent = self.layout.where(~F.col("has_monthly_transactions") & ~F.col("derive_transactions")).select("upload_id", F.lit("monthly_transactions").alias("column_name"))
        entries = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("field_value")) for c in KEY_NUMERIC))
        long = self.unclipped.select("upload_id", "line_no", F.inline(entries))
        return long.join(absent, ["upload_id", "column_name"], "left_anti").select("upload_id", "line_no", "column_name", "field_value")


def schema_report(customers: DataFrame, layout: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per upload and canonical column: how it was obtained, its kind and whether it varies."""
    kept_how = catalog.where(F.col("kept") & F.col("name").isin(CANONICAL)).select(
        "upload_id", F.col("name").alias("column_name"),
        F.when(F.col("normalised") == F.col("name"), "kept").otherwise("renamed").alias("how"),
    )
    varies = customers.groupBy("upload_id").agg(
        *[F.coalesce(F.min(F.col(c).cast("string")) != F.max(F.col(c).cast("string")), F.lit(False)).alias(c)
          for c in CANONICAL]
    )
    has = {c: F.col(f"has_{c}") for c in CANONICAL}
    derived = {
        "age": F.col("derive_age"),
        "monthly_transactions": F.col("derive_transactions"),
        "income_class": has["monthly_income"],
        "wallet_balance": has["monthly_income"],
        "churn_risk": has["monthly_transactions"] | F.col("derive_transactions"),
        "top_category": F.col("derive_top_category"),
    }
    rows = []
    for c in CANONICAL:
        kind = "numeric" if c in NUMERIC_OUT else "text"
        if c in ("monthly_transactions", "avg_transaction_amount"):
            fallback = F.lit("absent")
        else:
            fallback = F.lit("defaulted")
        status = F.when(has[c], F.lit("present"))
        if c in derived:
            status = status.when(derived[c], F.lit("derived"))
        status = status.otherwise(fallback)
        rows.append(F.struct(F.lit(c).alias("column_name"), status.alias("status"), F.lit(kind).alias("kind")))
    base = layout.select("upload_id", F.explode(F.array(*rows)).alias("r")).select("upload_id", "r.*")
    base = base.join(kept_how, ["upload_id", "column_name"], "left")
    vary = varies.select("upload_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("varies")) for c in CANONICAL
    ])).alias("v")).select("upload_id", "v.*")
    out = base.join(vary, ["upload_id", "column_name"], "left")
    status = F.when(F.col("status") == "present", F.col("how")).otherwise(F.col("status"))
    absent = status == "absent"
    return out.select(
        "upload_id", "column_name", status.alias("status"),
        F.when(absent, F.lit(None).cast("string")).otherwise(F.col("kind")).alias("kind"),
        F.when(absent, F.lit(None).cast("boolean")).otherwise(F.col("varies")).alias("varies"),
    )
