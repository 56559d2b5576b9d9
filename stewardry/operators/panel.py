"""Territory-by-year panel analytics: world figures, regional shares, rankings, bands and leaders.

Inputs are the forest panel (``country_code, country_name, year, forest_area_sqkm``), the land
panel (``... total_area_sq_mi``) and the regions lookup. The world is a stored row, never a
sum of territories. Country joins use the name unless stated; all joins are inner equi-joins,
so unmatched territories drop out before any ranking. Ratios use ``try_divide``: an undefined
share is NULL and is dropped before ranking or banding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stewardry.functions import presets
from stewardry.functions.numeric import round2, share_percent, sq_mi_to_sq_km
from stewardry.operators.clean import convert_units
from stewardry.operators.ordering import Key, add_order_index

FOREST = "forest_area_sqkm"
LAND_MI = "total_area_sq_mi"
LAND_KM = "total_area_sqkm"


def is_world_code(col: str = "country_code") -> Column:
    return F.col(col) == F.lit(presets.WORLD_CODE)


def not_world_name(col: str = "country_name") -> Column:
    return F.col(col) != F.lit(presets.WORLD_NAME)


def land_sqkm(land: DataFrame) -> DataFrame:
    """The land panel widened with ``total_area_sqkm``."""
    return convert_units(land, LAND_MI, LAND_KM)


def land_share(forest_col: str = FOREST, land_mi_col: str = LAND_MI) -> Column:
    """Forest share of land in percent: ``forest / (sq_mi * 2.59) * 100``, in that order."""
    return share_percent(F.col(forest_col), sq_mi_to_sq_km(F.col(land_mi_col)))


def pair_by_name(forest: DataFrame, land: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Forest rows paired with land rows of equal country name and year (inner, exact text).

    Repeated rows multiply, as an inner join does. The year filter is applied to both sides
    before the join and reaches the Parquet scans. Whole panels are merged in sorted order: Parquet stores
    them so small that Spark would take one for a table to broadcast, which then fills the memory of each task.
    """
    f = forest.hint("merge") if years is None else forest.where(F.col("year").isin(years))
    lnd = land if years is None else land.where(F.col("year").isin(years))
    return f.join(lnd.select("country_name", "year", LAND_MI), ["country_name", "year"])


def world_value_at(forest: DataFrame, years: list[int]) -> DataFrame:
    """Stored world forest area per requested year: ``year, total_forest``; repeats kept."""
    return forest.where(is_world_code() & F.col("year").isin(years)).select(
        "year", F.col(FOREST).alias("total_forest")
    )


def period_loss(forest: DataFrame, start: int, end: int) -> DataFrame:
    """World forest lost from ``start`` to ``end``: ``total_loss`` and ``percent_loss``.

    One row per pair of stored world rows of the two years (an equi-join on the world code),
    so no row if either year is absent.
    """
    a = forest.where(is_world_code() & (F.col("year") == start)).select("country_code", F.col(FOREST).alias("__a"))
    b = forest.where(is_world_code() & (F.col("year") == end)).select("country_code", F.col(FOREST).alias("__b"))
    return a.join(b, "country_code").select(
        (F.col("__a") - F.col("__b")).alias("total_loss"),
        round2(share_percent(F.col("__a") - F.col("__b"), F.col("__a"))).alias("percent_loss"),
    )


def largest_below(land: DataFrame, threshold: Column, year: int) -> DataFrame:
    """The land row of ``year`` with the largest km² strictly below ``threshold``.

    ``threshold`` is a scalar subquery: no row when it is empty, an error when it has several
    rows. Ties go to the smallest code. A distributed top-1, not a sort.
    """
    widened = land_sqkm(land.where(F.col("year") == year))
    return (
        widened.where(F.col(LAND_KM) < threshold)
        .orderBy(F.col(LAND_KM).desc(), F.col("country_code").asc())
        .limit(1)
    )


def nearest_below_loss(forest: DataFrame, land: DataFrame, start: int, end: int) -> DataFrame:
    """Territory whose end-year land is largest while smaller than the world's forest loss."""
    loss = period_loss(forest, start, end).select("total_loss")
    return largest_below(land, loss.scalar(), end)


def share_at(forest: DataFrame, land: DataFrame, years: list[int]) -> DataFrame:
    """World forest share per year: each stored world forest row paired with the world land row."""
    f = forest.where(is_world_code() & F.col("year").isin(years))
    lnd = land.where(is_world_code() & F.col("year").isin(years)).select("country_code", "year", LAND_MI)
    return f.join(lnd, ["country_code", "year"]).select(
        "year", round2(land_share()).alias("forest_percentage")
    )


def world_summary(forest: DataFrame, land: DataFrame, start: int, end: int) -> DataFrame:
    """The global section in one row; fails when a world year is stored more than once.

    Both world slices are tagged and aggregated together in one pass, so no cross join is
    needed; the nearest-below territory is a scalar subquery.
    """
    tagged = forest.where(is_world_code() & F.col("year").isin([start, end])).select(
        F.lit("forest").alias("t"), "year", F.col(FOREST).alias("v")
    ).unionByName(
        land.where(is_world_code() & F.col("year").isin([start, end])).select(
            F.lit("land").alias("t"), "year", F.col(LAND_MI).alias("v")
        )
    )

    def slot(t: str, y: int) -> tuple[Column, Column]:
        hit = (F.col("t") == t) & (F.col("year") == y)
        return F.count_if(hit), F.max(F.when(hit, F.col("v")))

    parts = {(t, y): slot(t, y) for t in ("forest", "land") for y in (start, end)}
    agg = tagged.agg(
        *[c.alias(f"n_{t}_{y}") for (t, y), (c, _) in parts.items()],
        *[v.alias(f"v_{t}_{y}") for (t, y), (_, v) in parts.items()],
    )
    too_many = F.greatest(*[F.col(f"n_{t}_{y}") for (t, y) in parts]) > 1
    fs, fe = F.col(f"v_forest_{start}"), F.col(f"v_forest_{end}")
    ls, le = F.col(f"v_land_{start}"), F.col(f"v_land_{end}")
    nearest = nearest_below_loss(forest, land, start, end).select("country_name")
    checked_start = F.when(too_many, F.raise_error(F.lit("a world year is stored more than once"))).otherwise(fs)
    return agg.select(
        checked_start.cast("double").alias("forest_start"),
        fe.alias("forest_end"),
        (fs - fe).alias("total_loss"),
        round2(share_percent(fs - fe, fs)).alias("percent_loss"),
        nearest.scalar().alias("nearest_below_name"),
        round2(share_percent(fs, sq_mi_to_sq_km(ls))).alias("share_start"),
        round2(share_percent(fe, sq_mi_to_sq_km(le))).alias("share_end"),
    )


def _region_sums(
    df: DataFrame, regions: DataFrame, value: Column, years: list[int] | None, by: str = "region"
) -> DataFrame:
    rows = df if years is None else df.where(F.col("year").isin(years))
    lookup = regions.select("country_code", "region", *([by] if by != "region" else []))
    joined = rows.join(lookup, "country_code").where(F.col("region") != F.lit(presets.WORLD_REGION))
    return joined.withColumn("__v", value)


def group_share(
    forest: DataFrame,
    land: DataFrame,
    regions: DataFrame,
    start: int = presets.START_YEAR,
    end: int = presets.END_YEAR,
    by: str = "region",
) -> DataFrame:
    """Forest share per group of territories in ``start`` and ``end``, each a ratio of independent sums.

    Forest and land are joined to regions by code separately and summed per group (a regions
    column, the region by default; the world row is left out), so a territory with land but no
    forest value still counts in the denominator. One row per group with both forest and land
    rows in those years; a NULL group value is a group of its own.
    """
    f = _region_sums(forest, regions, F.col(FOREST), [start, end], by).groupBy(by).agg(
        F.sum(F.when(F.col("year") == start, F.col("__v"))).alias("f_start"),
        F.sum(F.when(F.col("year") == end, F.col("__v"))).alias("f_end"),
    )
    lnd = _region_sums(land, regions, sq_mi_to_sq_km(F.col(LAND_MI)), [start, end], by).groupBy(by).agg(
        F.sum(F.when(F.col("year") == start, F.col("__v"))).alias("l_start"),
        F.sum(F.when(F.col("year") == end, F.col("__v"))).alias("l_end"),
    )
    return f.join(lnd, f[by].eqNullSafe(lnd[by])).select(
        f[by].alias(by),
        round2(share_percent(F.col("f_start"), F.col("l_start"))).alias(f"forest_percent_{start}"),
        round2(share_percent(F.col("f_end"), F.col("l_end"))).alias(f"forest_percent_{end}"),
    )


def group_share_by_year(forest: DataFrame, land: DataFrame, regions: DataFrame) -> DataFrame:
    """Forest share per region and year over the whole panel (same rules as :func:`group_share`)."""
    f = _region_sums(forest, regions, F.col(FOREST), None).groupBy("region", "year").agg(
        F.sum("__v").alias("forest_sqkm")
    )
    lnd = _region_sums(land, regions, sq_mi_to_sq_km(F.col(LAND_MI)), None).groupBy(
        "region", "year"
    ).agg(F.sum("__v").alias("land_sqkm"))
    return f.join(lnd, ["region", "year"]).select(
        "region",
        "year",
        "forest_sqkm",
        "land_sqkm",
        round2(share_percent(F.col("forest_sqkm"), F.col("land_sqkm"))).alias("forest_percent"),
    )


def compare_years(rows: DataFrame, by: list[str], start: int, end: int, time: str = "year", value: str = FOREST) -> DataFrame:
    """The sums of ``value`` per group in two years, as ``start_value`` and ``end_value``; groups that lack either go."""
    sums = rows.where(F.col(time).isin(start, end)).groupBy(*by).agg(
        F.sum(F.when(F.col(time) == start, F.col(value))).alias("start_value"),
        F.sum(F.when(F.col(time) == end, F.col(value))).alias("end_value"),
    )
    return sums.dropna(subset=["start_value", "end_value"])


def _start_end_sums(rows: DataFrame, by: list[str], start: int, end: int) -> DataFrame:
    return compare_years(rows, by, start, end).withColumnsRenamed({"start_value": "forest_90", "end_value": "forest_16"})


def _territory_years(forest: DataFrame, start: int, end: int) -> DataFrame:
    return forest.where(F.col("year").isin([start, end]) & not_world_name())


def rank_absolute_gain(forest: DataFrame, start: int = presets.START_YEAR, end: int = presets.END_YEAR) -> DataFrame:
    """Change from ``start`` to ``end`` per pair of rows with equal name, largest gain first.

    Repeated rows multiply; a NULL change ranks after every known one.
    """
    a = forest.where((F.col("year") == start) & not_world_name()).select("country_name", F.col(FOREST).alias("__a"))
    b = forest.where((F.col("year") == end) & not_world_name()).select("country_name", F.col(FOREST).alias("__b"))
    pairs = b.join(a, "country_name").select("country_name", (F.col("__b") - F.col("__a")).alias("forest_dif"))
    ranked = add_order_index(pairs, [Key("forest_dif", descending=True, nulls_first=False)], "forest_rank", "rank")
    return ranked.select("country_name", "forest_dif", F.col("forest_rank").cast("int"))


def _relative_change() -> Column:
    return share_percent(F.col("forest_16") - F.col("forest_90"), F.col("forest_90"))


def rank_percent_gain(forest: DataFrame, start: int = presets.START_YEAR, end: int = presets.END_YEAR) -> DataFrame:
    """Relative change per territory name (repeats summed), largest relative gain first."""
    sums = _start_end_sums(_territory_years(forest, start, end), ["country_name"], start, end).where(
        F.col("forest_90") != 0
    )
    withpct = sums.withColumn("__pct", _relative_change())
    ranked = add_order_index(withpct, [Key("__pct", descending=True, nulls_first=False)], "forest_percent_rank", "rank")
    return ranked.select(
        "country_name",
        "forest_90",
        "forest_16",
        round2(F.col("forest_16") - F.col("forest_90")).alias("forest_dif"),
        round2(F.col("__pct")).alias("forest_dif_percent"),
        F.col("forest_percent_rank").cast("int"),
    )


def loss_rows(forest: DataFrame, regions: DataFrame, start: int, end: int) -> DataFrame:
    """Per territory name, the unrounded change with its region (joined by name after summing)."""
    sums = _start_end_sums(_territory_years(forest, start, end), ["country_name"], start, end)
    return sums.join(regions.select("country_name", "region"), "country_name").select(
        "country_name", "region", (F.col("forest_16") - F.col("forest_90")).alias("forest_dif")
    )


def rank_absolute_loss(
    forest: DataFrame, regions: DataFrame, start: int = presets.START_YEAR, end: int = presets.END_YEAR
) -> DataFrame:
    """Absolute change per territory with its region, most negative first."""
    rows = loss_rows(forest, regions, start, end)
    ranked = add_order_index(rows, [Key("forest_dif")], "forest_rank", "rank")
    return ranked.select(
        "country_name", "region", round2(F.col("forest_dif")).alias("forest_dif"), F.col("forest_rank").cast("int")
    )


def rank_percent_loss(
    forest: DataFrame, regions: DataFrame, start: int = presets.START_YEAR, end: int = presets.END_YEAR
) -> DataFrame:
    """Relative change per (territory, region), joined to regions before summing; most negative first."""
    joined = _territory_years(forest, start, end).join(regions.select("country_name", "region"), "country_name")
    sums = _start_end_sums(joined, ["country_name", "region"], start, end).where(F.col("forest_90") != 0)
    withpct = sums.withColumn("__pct", _relative_change())
    ranked = add_order_index(withpct, [Key("__pct")], "forest_percent_rank", "rank")
    return ranked.select(
        "country_name",
        "region",
        "forest_90",
        "forest_16",
        round2(F.col("forest_16") - F.col("forest_90")).alias("forest_dif"),
        round2(F.col("__pct")).alias("forest_dif_percent"),
        F.col("forest_percent_rank").cast("int"),
    )


def top_loss_per_region(
    forest: DataFrame, regions: DataFrame, start: int = presets.START_YEAR, end: int = presets.END_YEAR, k: int = 3
) -> DataFrame:
    """The ``k`` largest absolute losses within each region; ties may give more rows.

    ``rank <= k`` over a region window lets Spark keep only the top rows of each region in
    every partition before the shuffle, so a region holding most territories costs no more
    than ``k`` rows per partition.
    """
    rows = loss_rows(forest, regions, start, end)
    w = Window.partitionBy("region").orderBy(F.col("forest_dif").asc())
    return (
        rows.withColumn("region_rank", F.rank().over(w))
        .where(F.col("region_rank") <= k)
        .select("region", "country_name", round2(F.col("forest_dif")).alias("forest_dif"), F.col("region_rank").cast("int"))
    )


def _valid_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.where(F.col(FOREST).isNotNull() & F.col(LAND_MI).isNotNull() & (F.col(LAND_MI) != 0))


def band_label(share: Column) -> Column:
    """Fixed quarter bands; the upper bound of each band is inclusive."""
    expr = None
    for bound, label in presets.QUARTILE_BANDS:
        expr = F.when(share <= bound, F.lit(label)) if expr is None else expr.when(share <= bound, F.lit(label))
    return expr.otherwise(F.lit(presets.QUARTILE_TOP))


def band_counts(forest: DataFrame, land: DataFrame, year: int = presets.END_YEAR) -> DataFrame:
    """Territories per fixed share band in ``year`` (rounded share; world row included)."""
    pairs = _valid_pairs(pair_by_name(forest, land, [year]))
    return (
        pairs.withColumn("quartile", band_label(round2(land_share())))
        .groupBy("quartile")
        .agg(F.count(F.lit(1)).alias("country_count"))
    )


def band_members(
    forest: DataFrame,
    land: DataFrame,
    regions: DataFrame,
    year: int = presets.END_YEAR,
    above: float = presets.HIGH_FOREST_THRESHOLD,
) -> DataFrame:
    """Territories whose rounded share in ``year`` is above ``above``, with region; repeats kept."""
    pairs = _valid_pairs(pair_by_name(forest, land, [year]))
    joined = pairs.join(regions.select("country_name", "region"), "country_name")
    return (
        joined.withColumn("forestation", round2(land_share()))
        .where(F.col("forestation") > above)
        .select("country_name", "region", "forestation")
    )


def level_label(
    share: Column, below: float = presets.LEVEL_LOW_BELOW, upto: float = presets.LEVEL_MEDIUM_UPTO, labels: tuple[str, str, str] = ("Low", "Medium", "High")
) -> Column:
    """One of three labels: under ``below``, from there to ``upto`` inclusive, and above."""
    low, medium, high = map(F.lit, labels)
    return F.when(share < below, low).when(share <= upto, medium).otherwise(high)


def band_crosstab(
    forest: DataFrame, land: DataFrame, start: int = presets.START_YEAR, end: int = presets.END_YEAR
) -> DataFrame:
    """Territories per forestation level in ``start`` and ``end`` side by side (unrounded share)."""
    pairs = _valid_pairs(pair_by_name(forest.where(not_world_name()), land, [start, end]))
    return (
        pairs.withColumn("forestation_level", level_label(land_share()))
        .groupBy("forestation_level")
        .agg(
            F.count_if(F.col("year") == start).alias(f"country_count_{start}"),
            F.count_if(F.col("year") == end).alias(f"country_count_{end}"),
        )
    )


def top_per_group(
    forest: DataFrame,
    regions: DataFrame,
    years: list[int] | None = None,
    k: int = 1,
) -> DataFrame:
    """Per year, region and income group, the territories with the largest forest area (ties kept).

    A partitioned ``rank() <= k``, which Spark limits per group on both sides of the shuffle.
    """
    years = years or [presets.START_YEAR, presets.END_YEAR]
    rows = forest.where(F.col("year").isin(years) & not_world_name() & F.col(FOREST).isNotNull()).join(
        regions.select("country_name", "region", "income_group"), "country_name"
    )
    w = Window.partitionBy("year", "region", "income_group").orderBy(F.col(FOREST).desc())
    return (
        rows.withColumn("__r", F.rank().over(w))
        .where(F.col("__r") <= k)
        .select("year", "country_name", "region", "income_group", FOREST)
    )


def share_panel(forest: DataFrame, land: DataFrame) -> DataFrame:
    """Every forest row paired with its land row by name and year, with the share in percent."""
    pairs = pair_by_name(forest, land)
    return pairs.select(
        "country_code",
        "country_name",
        "year",
        FOREST,
        sq_mi_to_sq_km(F.col(LAND_MI)).alias(LAND_KM),
        round2(land_share()).alias("forest_percentage"),
    )


def share_over_land(forest: DataFrame, land: DataFrame) -> DataFrame:
    """Territory-years whose forest exceeds their land area."""
    pairs = pair_by_name(forest, land).where(F.col(FOREST).isNotNull() & F.col(LAND_MI).isNotNull())
    return pairs.where(F.col(FOREST) > sq_mi_to_sq_km(F.col(LAND_MI))).select(
        "country_code", "country_name", "year", FOREST, sq_mi_to_sq_km(F.col(LAND_MI)).alias(LAND_KM)
    )


def world_vs_territories(forest: DataFrame) -> DataFrame:
    """Per year, the stored world value beside the sum over territories."""
    world = is_world_code()
    return forest.groupBy("year").agg(
        F.sum(F.when(world, F.col(FOREST))).alias("world_forest_sqkm"),
        F.sum(F.when(~world, F.col(FOREST))).alias("territory_forest_sqkm"),
        F.count_distinct(F.when(~world & F.col(FOREST).isNotNull(), F.col("country_code"))).alias("territories"),
    ).withColumn("gap", F.col("world_forest_sqkm") - F.col("territory_forest_sqkm"))


def duplicate_keys(df: DataFrame, table_name: str, measure: str) -> DataFrame:
    """(code, year) stored more than once, with how many distinct non-NULL values the copies hold."""
    return (
        df.groupBy("country_code", "year")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct(F.col(measure)).alias("distinct_values"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(table_name).alias("table_name"), "country_code", "year", "occurrences", "distinct_values")
    )


def unmatched_names(forest: DataFrame, regions: DataFrame) -> DataFrame:
    """Territories whose name matches no regions row, and whether their code would."""
    names = forest.select("country_code", "country_name").distinct()
    unmatched = names.join(regions.select("country_name").distinct(), "country_name", "left_anti")
    codes = regions.select("country_code").distinct().withColumn("code_matches", F.lit(True))
    return unmatched.join(codes, "country_code", "left").select(
        "country_code", "country_name", F.coalesce(F.col("code_matches"), F.lit(False)).alias("code_matches")
    )


def band_shares(forest: DataFrame, land: DataFrame, year: int = presets.END_YEAR) -> DataFrame:
    """The unrounded shares of the pairs the fixed bands count (world included)."""
    pairs = _valid_pairs(pair_by_name(forest, land, [year]))
    return pairs.select("country_name", land_share().alias("share"))
