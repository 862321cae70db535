"""Growth, linear trends and forecasts over any number of monthly series.

A series is a ``(keys..., report_month, value)`` table.  Position in month
order, not elapsed time, is the x axis (x = 0..n-1), so gaps are ignored.
Every function handles all series in one grouped plan: the position window
and the regression aggregate both partition by the series key, so one
shuffle by key serves both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletscope.functions import vocab

MONTH = "report_month"


def with_position(series: DataFrame, keys: list[str], order: str = MONTH) -> DataFrame:
    """Adds x (0-based position in ``order``) and n (series length)."""
    w = Window.partitionBy(*keys).orderBy(order)
    whole = Window.partitionBy(*keys)
    return series.withColumn("x", (F.row_number().over(w) - 1).cast("double")).withColumn(
        "n", F.count(F.lit(1)).over(whole)
    )


def _fit_columns(y: Column, x: Column, n: Column, prefix: str = "") -> list[Column]:
    """Least-squares slope, intercept and population sd of the residuals.

    ``sigma = sqrt(max(Syy - slope * Sxy, 0) / n)``; a one-point series has
    slope 0, intercept y and sigma 0.
    """
    slope = F.coalesce(F.regr_slope(y, x), F.lit(0.0))
    intercept = F.coalesce(F.regr_intercept(y, x), F.avg(y))
    resid = F.coalesce(F.regr_syy(y, x) - F.coalesce(F.regr_slope(y, x), F.lit(0.0)) * F.regr_sxy(y, x), F.lit(0.0))
    sigma = F.sqrt(F.greatest(resid, F.lit(0.0)) / n)
    return [slope.alias(f"{prefix}slope"), intercept.alias(f"{prefix}intercept"), sigma.alias(f"{prefix}sigma")]


def linear_trend_fit(series: DataFrame, keys: list[str], measures: list[str], order: str = MONTH) -> DataFrame:
    """One row per key and measure: n, slope, intercept, sigma."""
    keys = list(keys)
    pos = with_position(series, keys, order)
    long = pos.select(
        *keys, "x",
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("y")) for m in measures
        ])).alias("m"),
    ).select(*keys, "x", "m.measure", "m.y")
    n = F.count(F.lit(1))
    return long.groupBy(*keys, "measure").agg(n.alias("n"), *_fit_columns(F.col("y"), F.col("x"), n))


def fits_with_last(series: DataFrame, keys: list[str], measures: list[str], order: str = MONTH) -> DataFrame:
    """Fits of every measure in one aggregate per key, with the last date and last values."""
    keys = list(keys)
    pos = with_position(series, keys, order)
    n = F.count(F.lit(1))
    aggs = [F.max(order).alias("last_date"), n.alias("n")]
    for m in measures:
        aggs += _fit_columns(F.col(m).cast("double"), F.col("x"), n, f"{m}_")
        aggs.append(F.max_by(F.col(m), F.col("x")).alias(f"{m}_last"))
    return pos.groupBy(*keys).agg(*aggs)


def backtest(series: DataFrame, keys: list[str], measures: list[str], holdout: int = vocab.DEFAULT_HORIZON,
             band_scale: float = vocab.BAND_SCALE, z: float = vocab.BAND_Z, order: str = MONTH) -> DataFrame:
    """How far forecasts miss the last ``holdout`` points of each series, when fitted on the points before them.

    Per key and measure: ``n`` points fitted, the absolute error as a percentage of
    the actual values, the same for repeating the last fitted point, and the
    percentage of points inside the forecast's band.  Series without a point left
    to fit give no row.
    """
    if not 1 <= holdout <= 12:
        raise ValueError("holdout must be 1 to 12 points")
    keys = list(keys)
    placed = with_position(series, keys, order).withColumnRenamed("n", "points")
    early = F.col("x") < F.col("points") - holdout
    fits = fits_with_last(placed.where(early).select(series.columns), keys, measures, order)
    entries = F.array(*(F.struct(
        F.lit(m).alias("measure"), F.col(m).cast("double").alias("actual"), F.col(f"{m}_last").cast("double").alias("naive"),
        forecast_value(F.col(f"{m}_intercept"), F.col(f"{m}_slope"), F.col("n"), F.col("x") - F.col("n") + 1).alias("forecast"),
        (F.lit(z * band_scale) * F.col(f"{m}_sigma")).alias("band"),
    ) for m in measures))
    held = placed.where(~early).join(fits, keys).select(*keys, "n", F.inline(entries))

    def error_pct(forecast: str) -> Column:
        size = F.sum(F.abs("actual"))
        return F.when(size > 0, 100.0 * F.sum(F.abs(F.col("actual") - F.col(forecast))) / size)

    inside = F.col("actual").between(F.col("forecast") - F.col("band"), F.col("forecast") + F.col("band"))
    return held.groupBy(*keys, "measure", "n").agg(
        error_pct("forecast").alias("error_pct"), error_pct("naive").alias("naive_error_pct"), (100.0 * F.avg(inside.cast("int"))).alias("in_band_pct")
    ).select(*keys, "measure", "n", "error_pct", "naive_error_pct", "in_band_pct")


def forecast_value(intercept: Column, slope: Column, n: Column, step: Column) -> Column:
    return intercept + slope * (n - F.lit(1) + step)


def linear_forecast(
    series: DataFrame,
    keys: list[str],
    measure: str = "txn_count",
    horizon: int = vocab.DEFAULT_HORIZON,
    step_days: int = vocab.STEP_DAYS,
    band_scale: float = vocab.BAND_SCALE,
    z: float = vocab.BAND_Z,
    order: str = MONTH,
) -> DataFrame:
    """Per key and step h = 1..horizon: step_date, forecast and a +/- z * band_scale * sigma band."""
    if not 1 <= horizon <= 12:
        raise ValueError("horizon must be 1 to 12 steps")
    fits = fits_with_last(series, keys, [measure], order)
    return forecast_rows(fits, keys, measure, horizon, step_days, band_scale, z)


def forecast_rows(fits: DataFrame, keys: list[str], measure: str, horizon: int,
                  step_days: int = vocab.STEP_DAYS, band_scale: float = vocab.BAND_SCALE,
                  z: float = vocab.BAND_Z) -> DataFrame:
    """Expand one fit row per key into ``horizon`` forecast rows (a narrow explode)."""
    keys = list(keys)
    step = F.col("step")
    value = forecast_value(F.col(f"{measure}_intercept"), F.col(f"{measure}_slope"), F.col("n"), step)
    band = F.lit(z * band_scale) * F.col(f"{measure}_sigma")
    return (
        fits.select(*keys, "last_date", "n", f"{measure}_intercept", f"{measure}_slope", band.alias("_band"),
                    F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
        .select(*keys, step.cast("int").alias("step"),
                F.date_add(F.col("last_date"), step * step_days).alias("step_date"),
                value.alias("forecast"), "_band")
        .select(*keys, "step", "step_date", "forecast",
                (F.col("forecast") - F.col("_band")).alias("lo"), (F.col("forecast") + F.col("_band")).alias("hi"))
    )


def category_growth(series: DataFrame, keys: list[str] = ("category",), value: str = "txn_count",
                    window: int = 3, digits: int = 1, order: str = MONTH) -> DataFrame:
    """Mean of the last ``window`` points against the ``window`` before, as a rounded percent.

    0.0 with fewer than 2 * window points or a non-positive earlier mean.
    """
    keys = list(keys)
    pos = with_position(series, keys, order)
    back = F.col("n") - F.col("x")  # 1 for the last point
    agg = pos.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(F.when(back <= window, F.col(value))).alias("_new"),
        F.avg(F.when((back > window) & (back <= 2 * window), F.col(value))).alias("_old"),
    )
    growth = F.when((F.col("_n") < 2 * window) | (F.col("_old") <= 0), F.lit(0.0)).otherwise(
        F.bround((F.col("_new") - F.col("_old")) / F.col("_old") * 100.0, digits)
    )
    return agg.select(*keys, growth.cast("double").alias("growth_pct"))


def recent_point_growth(series: DataFrame, keys: list[str] = ("category",), value: str = "txn_count",
                        order: str = MONTH) -> DataFrame:
    """(last / third-from-last - 1) * 100; 0.0 with fewer than 3 points, NULL if the base is 0."""
    keys = list(keys)
    pos = with_position(series, keys, order)
    back = F.col("n") - F.col("x")
    agg = pos.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(back == 1, F.col(value))).cast("double").alias("_last"),
        F.max(F.when(back == 3, F.col(value))).cast("double").alias("_base"),
    )
    pct = F.when(F.col("_n") < 3, F.lit(0.0)).otherwise(
        (F.try_divide(F.col("_last"), F.col("_base")) - 1.0) * 100.0
    )
    return agg.select(*keys, pct.alias("pct"))


def forecast_growth(series: DataFrame, keys: list[str] = ("category",), measure: str = "txn_count",
                    horizon: int = vocab.DEFAULT_HORIZON, order: str = MONTH) -> DataFrame:
    """(forecast at the last step / last value - 1) * 100, unrounded; NULL if the last value is 0."""
    keys = list(keys)
    fits = fits_with_last(series, keys, [measure], order)
    final = forecast_value(F.col(f"{measure}_intercept"), F.col(f"{measure}_slope"), F.col("n"), F.lit(horizon))
    last = F.col(f"{measure}_last").cast("double")
    return fits.select(*keys, ((F.try_divide(final, last)) - 1.0).alias("_r")).select(
        *keys, (F.col("_r") * 100.0).alias("pct")
    )


def forecast_summary(series: DataFrame, keys: list[str] = ("category",), horizon: int = vocab.DEFAULT_HORIZON,
                     order: str = MONTH) -> DataFrame:
    """Last count, step-``horizon`` count and amount forecasts, the summed amount forecast and direction."""
    keys = list(keys)
    fits = fits_with_last(series, keys, ["txn_count", "txn_amount"], order)
    n, h = F.col("n"), F.lit(horizon)
    count_fc = forecast_value(F.col("txn_count_intercept"), F.col("txn_count_slope"), n, h)
    amount_fc = forecast_value(F.col("txn_amount_intercept"), F.col("txn_amount_slope"), n, h)
    # Sum over steps 1..h of intercept + slope * (n - 1 + step), in closed form.
    steps_sum = F.lit(horizon * (horizon + 1) / 2.0)
    amount_total = F.col("txn_amount_intercept") * h + F.col("txn_amount_slope") * ((n - 1) * h + steps_sum)
    last = F.col("txn_count_last")
    return fits.select(
        *keys,
        last.cast("long").alias("last_count"),
        count_fc.cast("long").alias("forecast_count"),
        amount_fc.alias("forecast_amount"),
        amount_total.alias("amount_total"),
        F.when(count_fc > last, "Rising").otherwise("Falling").alias("trend"),
    )


def growth_sources(reports: DataFrame, series: DataFrame, window: int = 3, order: str = MONTH) -> DataFrame:
    """Each category's growth split by merchants that stayed, joined or left.

    ``reports`` are the current ones, ``series`` the monthly series built from
    them.  A category's last ``window`` points are its new months, the ``window``
    before its old ones; shorter series give no row.  A merchant that reported in
    both has stayed.  Every source has a row, also one without merchants, and
    ``contribution_pct`` sums to the category's growth.
    """
    back = F.col("n") - F.col("x")
    months = with_position(series, ["category"], order).where((F.col("n") >= 2 * window) & (back <= 2 * window)).select("category", order, (back <= window).alias("new"))
    count = F.coalesce("txn_count", F.lit(0))
    merchants = reports.join(F.broadcast(months), ["category", order]).groupBy("category", "merchant_id").agg(
        F.max("new").alias("in_new"), F.min("new").alias("only_new"),
        F.sum(F.when(~F.col("new"), count).otherwise(0)).alias("old_count"), F.sum(F.when(F.col("new"), count).otherwise(0)).alias("new_count"),
    )
    source = F.when(F.col("only_new"), "joined").when(F.col("in_new"), "stayed").otherwise("left")
    found = merchants.groupBy("category", source.alias("source")).agg(F.count("*").alias("merchants"), F.sum("old_count").alias("old_count"), F.sum("new_count").alias("new_count"))
    every = months.select("category").distinct().select("category", F.explode(F.array(*map(F.lit, ("stayed", "joined", "left")))).alias("source"))
    filled = every.join(found, ["category", "source"], "left").fillna(0, ["merchants", "old_count", "new_count"])
    before = F.sum("old_count").over(Window.partitionBy("category"))
    return filled.withColumn("contribution_pct", F.when(before > 0, 100.0 * (F.col("new_count") - F.col("old_count")) / before))


def growth_as_published(reports: DataFrame, lag_days: int = 7, window: int = 3, order: str = MONTH) -> DataFrame:
    """Growth of every month and category as known ``lag_days`` days after the month's end, against what all reports give.

    ``reports`` are all reports with a known category, replaced ones included.  A
    report counts from the first publication after its arrival until the first one
    after its replacement, so one pass turns reports into changes of monthly
    totals, and only these few sums are repeated for the months that follow.
    """
    versions = Window.partitionBy("merchant_id", "category", order).orderBy("reported_at", "report_id")

    def published_with(arrival: str) -> Column:
        day = F.date_from_unix_date((F.floor(F.unix_seconds(arrival) / 86400) - lag_days).cast("int"))
        return F.greatest(F.trunc(day, "month"), order)

    def change(view: str, month: Column, sign: int) -> Column:
        return F.struct(F.lit(view).alias("view"), month.alias("known"), (sign * F.coalesce("txn_count", F.lit(0))).alias("txn_count"), F.lit(sign).alias("reports"))

    replaced = F.col("replaced_at").isNotNull()
    changes = F.array(
        change("published", published_with("reported_at"), 1),
        F.when(replaced, change("published", published_with("replaced_at"), -1)),
        F.when(~replaced, change("final", F.col(order), 1)),
    )
    sums = (
        reports.withColumn("replaced_at", F.lead("reported_at").over(versions))
        .select("category", order, F.explode(F.filter(changes, lambda c: c.isNotNull())).alias("c")).select("category", order, "c.*")
        .groupBy("view", "category", order, "known").agg(F.sum("txn_count").alias("txn_count"), F.sum("reports").alias("reports"))
    )
    months = reports.select(F.col(order).alias("month")).distinct()
    last = months.agg(F.max("month").alias("last"))
    known = (
        sums.join(F.broadcast(last), F.col("known") <= F.col("last"))
        .withColumn("month", F.explode(F.expr("sequence(known, last, interval 1 month)"))).join(F.broadcast(months), "month", "left_semi")
        .groupBy("view", "month", "category", order).agg(F.sum("txn_count").alias("txn_count"), F.sum("reports").alias("reports")).where("reports > 0")
    )
    growth = category_growth(known, ["month", "category", "view"], window=window, order=order)
    both = growth.groupBy("month", "category").agg(*(F.max(F.when(F.col("view") == v, F.col("growth_pct"))).alias(f"{v}_pct") for v in ("published", "final")))

    def place(pct: str) -> Column:
        return F.when(F.col(pct).isNotNull(), F.row_number().over(Window.partitionBy("month").orderBy(F.desc(pct), "category")))

    return both.select(
        F.col("month").alias(order), "category", "published_pct", "final_pct", F.round(F.col("final_pct") - F.col("published_pct"), 1).alias("revision"),
        place("published_pct").alias("published_rank"), place("final_pct").alias("final_rank"),
    )


def growth_ranking(growth: DataFrame, key: str = "category") -> DataFrame:
    """Rank by growth (1 = highest, ties by key ascending) and flag growth >= 0.

    The growth table has one row per series key, so the global ranking
    window runs over an already-aggregated, small input.
    """
    w = Window.orderBy(F.desc("growth_pct"), F.asc(key))
    return growth.select(
        key, "growth_pct", F.row_number().over(w).cast("int").alias("rank_no"),
        (F.col("growth_pct") >= 0).alias("growing"),
    )


def rising_and_declining(growth: DataFrame, key: str = "category", rising: int = 3, declining: int = 2) -> DataFrame:
    """Top ``rising`` and bottom ``declining`` keys by growth, whatever their sign."""
    top = growth.orderBy(F.desc("growth_pct"), F.asc(key)).limit(rising)
    bottom = growth.orderBy(F.asc("growth_pct"), F.asc(key)).limit(declining)
    w_top = Window.orderBy(F.desc("growth_pct"), F.asc(key))
    w_bot = Window.orderBy(F.asc("growth_pct"), F.asc(key))
    return top.select(F.lit("rising").alias("side"), F.row_number().over(w_top).cast("int").alias("place"),
                      key, "growth_pct").unionByName(
        bottom.select(F.lit("declining").alias("side"), F.row_number().over(w_bot).cast("int").alias("place"),
                      key, "growth_pct"))


def next_month_projection(series: DataFrame, growth: DataFrame, key: str = "category",
                          value: str = "txn_count", months: int = 3, order: str = MONTH) -> DataFrame:
    """For the fastest grower: last value * (1 + g / 100 / months), truncated, and g / months."""
    pos = with_position(series, [key], order)
    last = pos.where(F.col("x") == F.col("n") - 1).select(key, F.col(value).alias("last_count"))
    best = growth.orderBy(F.desc("growth_pct"), F.asc(key)).limit(1)
    g = F.col("growth_pct")
    return best.join(last, key).select(
        key, F.col("last_count").cast("long").alias("last_count"), g.alias("growth_pct"),
        (F.col("last_count") * (1.0 + g / 100.0 / months)).cast("long").alias("projected"),
        (g / months).alias("mom_pct"),
    )


def volume_pivot(series: DataFrame, categories: list[str], value: str = "txn_count", order: str = MONTH) -> DataFrame:
    """One row per month with one column per category (lower case, spaces as _); NULL where absent."""
    pivot = series.groupBy(order).pivot("category", categories).agg(F.first(value))
    return pivot.select(order, *[F.col(f"`{c}`").cast("long").alias(c.lower().replace(" ", "_")) for c in categories])
