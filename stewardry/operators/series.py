"""Yearly series per key: completing them, and their changes over periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def complete_series(panel: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """(key, time, value, method) for every key and every year from the panel's first to its last.

    ``panel`` has one row per key and year at most; a NULL value isn't a report. Years between two reports
    lie on the straight line between them ("interpolated"), years before the first or after the last one take
    its value ("carried"), and keys that never report have NULL ("none"). Reports stay as they are.

    Each report fills the years up to the next one, so one sort by key is enough and no grid of keys and
    years is joined.
    """
    first, last = panel.agg(F.min(time), F.max(time)).first()
    by_time = Window.partitionBy(key).orderBy("__at")
    rows = panel.select(key, F.col(time).alias("__at"), F.col(value).alias("__value"))
    # Reports, or one row for a key that has none.
    rows = rows.withColumns({"__reports": F.count("__value").over(Window.partitionBy(key)), "__nth": F.row_number().over(by_time)})
    rows = rows.where("__value is not null or (__reports = 0 and __nth = 1)")
    rows = rows.withColumns({"__next": F.lead("__at").over(by_time), "__then": F.lead("__value").over(by_time), "__before": F.lag("__at").over(by_time)})
    begin = F.when(F.col("__before").isNull(), F.lit(first)).otherwise(F.col("__at"))
    filled = rows.withColumn(time, F.explode(F.sequence(begin, F.coalesce(F.col("__next") - 1, F.lit(last)))))
    at, now, then, next_ = F.col(time), F.col("__value"), F.col("__then"), F.col("__next")
    between = (at > F.col("__at")) & next_.isNotNull()
    method = F.when(now.isNull(), "none").when(at == F.col("__at"), "reported").when(between, "interpolated").otherwise("carried")
    line = now + (then - now) * (at - F.col("__at")) / (next_ - F.col("__at"))
    return filled.select(key, time, F.when(between, line).otherwise(now).alias(value), method.alias("method"))


def change_by_period(panel: DataFrame, group: str, key: str, time: str, value: str, periods: Sequence[tuple[int, int]]) -> DataFrame:
    """Change of ``value`` per group over each period of two years, in one pass whatever the periods.

    Returns the group, ``start_year``, ``end_year``, the sums ``start_value`` and ``end_value``, their difference
    ``net_change``, the sums of all keys that fell (``gross_loss``, positive) and rose (``gross_gain``), and
    ``annual_change_percent``, the constant yearly rate, NULL unless both sums are above 0. Only keys with
    a value in both years count, so that net change is always gain less loss.
    """
    wanted = [F.struct(F.lit(a).alias("start_year"), F.lit(b).alias("end_year")) for a, b in dict.fromkeys(periods)]
    rows = panel.where(F.col(time).isin(*{year for period in periods for year in period}) & F.col(value).isNotNull())
    rows = rows.withColumn("__period", F.explode(F.filter(F.array(*wanted), lambda p: (p["start_year"] == F.col(time)) | (p["end_year"] == F.col(time)))))
    at = lambda year: F.sum(F.when(F.col(time) == F.col(f"__period.{year}"), F.col(value)))
    pairs = rows.groupBy(group, key, "__period").agg(at("start_year").alias("a"), at("end_year").alias("b")).dropna(subset=["a", "b"])
    change = F.col("b") - F.col("a")
    sums = pairs.groupBy(group, "__period").agg(
        F.sum("a").alias("start_value"),
        F.sum("b").alias("end_value"),
        F.sum(F.greatest(-change, F.lit(0.0))).alias("gross_loss"),
        F.sum(F.greatest(change, F.lit(0.0))).alias("gross_gain"),
    )
    start, end, years = F.col("start_value"), F.col("end_value"), F.col("end_year") - F.col("start_year")
    rate = (F.pow(end / start, 1 / years) - 1) * 100
    return sums.select(group, "__period.*", "start_value", "end_value", "gross_loss", "gross_gain").withColumns(
        {"net_change": end - start, "annual_change_percent": F.when((start > 0) & (end > 0) & (years != 0), rate)}
    )


def trend_test(panel: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Mann-Kendall test and Theil-Sen slope of every key's series that has two values or more.

    Returns the key, ``years`` (values in the series), ``score`` (pairs that rise less pairs that fall), its
    standard score ``z``, corrected for ties, and ``slope``, the median yearly change over all pairs. ``panel`` has one
    row per key and year at most; NULL values are left out, and gaps may stay, as the slope counts the years between.

    A series is short, one value a year, so its pairs are compared within its own row. No row is joined.
    """
    rows = panel.where(F.col(value).isNotNull()).groupBy(key).agg(F.array_sort(F.collect_list(F.struct(F.col(time).alias("t"), F.col(value).alias("v")))).alias("__series"))
    series, years = F.col("__series"), F.size("__series")
    earlier = lambda b, at: F.transform(F.slice(series, 1, at), lambda a: F.struct(F.signum(b["v"] - a["v"]).cast("int").alias("sign"), ((b["v"] - a["v"]) / (b["t"] - a["t"])).alias("slope")))
    same = F.transform(series, lambda a: F.size(F.filter(series, lambda b: b["v"] == a["v"])))
    total = lambda numbers: F.aggregate(numbers, F.lit(0), lambda found, x: found + x)
    rows = rows.where(years > 1).select(
        key,
        years.alias("years"),
        F.flatten(F.transform(series, earlier)).alias("__pairs"),
        # Each of t equal values adds its part of t (t - 1) (2 t + 5).
        total(F.transform(same, lambda t: (t - 1) * (2 * t + 5))).alias("__ties"),
    )
    rows = rows.select(key, "years", "__ties", total(F.col("__pairs.sign")).alias("score"), F.array_sort("__pairs.slope").alias("__slopes"))
    n, score, slopes, pairs = F.col("years"), F.col("score"), F.col("__slopes"), F.size("__slopes")
    deviation = F.sqrt((n * (n - 1) * (2 * n + 5) - F.col("__ties")) / 18)
    middle = lambda place: F.get(slopes, F.floor(place / 2).cast("int"))
    return rows.select(
        key, "years", "score", F.when(score == 0, 0.0).otherwise((score - F.signum(score)) / deviation).alias("z"), ((middle(pairs - 1) + middle(pairs)) / 2).alias("slope")
    )
