"""Forest report jobs over the territory-by-year panel.

Each job reads the forest, land and regions tables by their declared schemas from the folder it
is given and returns one report section; ``forestation_report_build`` publishes every section
of the report as one committed set. ``start`` and ``end`` default to the report's periods.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.functions import presets
from stewardry.functions.numeric import share_percent, sq_mi_to_sq_km
from stewardry.operators import load, panel
from stewardry.operators.latest import first_and_current, upsert_latest
from stewardry.operators.profile import approx_quantiles
from stewardry.operators.series import change_by_period, complete_series, trend_test
from stewardry.operators.validate import find_missing
from stewardry.sources import tables
from stewardry.sources.publish import PinnedSet, materialize, publish_set, read_published, run_manifest, state_of

START, END = presets.START_YEAR, presets.END_YEAR
REPORT_SET = "forestation_report"
STAGING_SET = "forest_staging"
PANEL_SET = "forest_panel"
FILLED_SET = "forest_panel_filled"
STAR_SET = "forest_star"
#: The panels that revisions are merged into, with the tables of these.
PANELS = {"forest_area": "forest_revisions", "land_area": "land_revisions"}


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tables.forest_area(spark, base_dir), tables.land_area(spark, base_dir), tables.regions(spark, base_dir)


def land_area_sqkm_load(spark: SparkSession, base_dir: str, root: str | None = None, write: bool = True) -> DataFrame:
    """Every land row widened with its area in km²; stored as the widened land table."""
    widened = panel.land_sqkm(tables.land_area(spark, base_dir))
    if not write:
        return widened
    run = publish_set(spark, "land_area_sqkm", {"land_area": widened}, root)
    return read_published(spark, "land_area_sqkm", "land_area", root, run_id=run)


def forest_missing_area(spark: SparkSession, base_dir: str) -> DataFrame:
    return find_missing(tables.forest_area(spark, base_dir), panel.FOREST)


def land_missing_area(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel.land_sqkm(tables.land_area(spark, base_dir)).where(F.col(panel.LAND_KM).isNull())


def world_forest_by_year(spark: SparkSession, base_dir: str, start: int = START, end: int = END) -> DataFrame:
    return panel.world_value_at(tables.forest_area(spark, base_dir), [start, end])


def world_forest_loss(spark: SparkSession, base_dir: str, start: int = START, end: int = END) -> DataFrame:
    return panel.period_loss(tables.forest_area(spark, base_dir), start, end)


def land_nearest_below_loss(spark: SparkSession, base_dir: str, start: int = START, end: int = END) -> DataFrame:
    forest, land, _ = _inputs(spark, base_dir)
    return panel.nearest_below_loss(forest, land, start, end)


def world_forest_share(spark: SparkSession, base_dir: str, start: int = START, end: int = END) -> DataFrame:
    forest, land, _ = _inputs(spark, base_dir)
    return panel.share_at(forest, land, [start, end])


def forestation_world_summary(spark: SparkSession, base_dir: str, start: int = START, end: int = END) -> DataFrame:
    forest, land, _ = _inputs(spark, base_dir)
    return panel.world_summary(forest, land, start, end)


def region_forest_share(spark: SparkSession, base_dir: str, start: int = START, end: int = END) -> DataFrame:
    return panel.group_share(*_inputs(spark, base_dir), start, end)


def income_group_forest_share(spark: SparkSession, base_dir: str, start: int = START, end: int = END) -> DataFrame:
    """Forest share of land per income group in the start and end years, by the regional rules."""
    return panel.group_share(*_inputs(spark, base_dir), start, end, by="income_group")


def region_forest_share_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel.group_share_by_year(*_inputs(spark, base_dir))


def country_forest_gain_rank(spark: SparkSession, base_dir: str, start: int = START, end: int = END) -> DataFrame:
    return panel.rank_absolute_gain(tables.forest_area(spark, base_dir), start, end)


def country_forest_percent_gain_rank(spark: SparkSession, base_dir: str, start: int = START, end: int = END) -> DataFrame:
    return panel.rank_percent_gain(tables.forest_area(spark, base_dir), start, end)


def country_forest_loss_rank(spark: SparkSession, base_dir: str, start: int = START, end: int = END) -> DataFrame:
    forest, _, regions = _inputs(spark, base_dir)
    return panel.rank_absolute_loss(forest, regions, start, end)


def country_forest_percent_loss_rank(spark: SparkSession, base_dir: str, start: int = START, end: int = END) -> DataFrame:
    forest, _, regions = _inputs(spark, base_dir)
    return panel.rank_percent_loss(forest, regions, start, end)


def forest_loss_top_per_region(spark: SparkSession, base_dir: str, start: int = START, end: int = END, k: int = 3) -> DataFrame:
    forest, _, regions = _inputs(spark, base_dir)
    return panel.top_loss_per_region(forest, regions, start, end, k)


def forest_share_quartile_counts(spark: SparkSession, base_dir: str, year: int = END) -> DataFrame:
    forest, land, _ = _inputs(spark, base_dir)
    return panel.band_counts(forest, land, year)


def high_forest_countries(spark: SparkSession, base_dir: str, year: int = END) -> DataFrame:
    return panel.band_members(*_inputs(spark, base_dir), year)


def forestation_level_counts(spark: SparkSession, base_dir: str, start: int = START, end: int = END) -> DataFrame:
    forest, land, _ = _inputs(spark, base_dir)
    return panel.band_crosstab(forest, land, start, end)


def largest_forest_by_region_income(spark: SparkSession, base_dir: str, start: int = START, end: int = END) -> DataFrame:
    forest, _, regions = _inputs(spark, base_dir)
    return panel.top_per_group(forest, regions, [start, end])


def forest_share_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    forest, land, _ = _inputs(spark, base_dir)
    return panel.share_panel(forest, land)


def forest_share_over_land(spark: SparkSession, base_dir: str) -> DataFrame:
    forest, land, _ = _inputs(spark, base_dir)
    return panel.share_over_land(forest, land)


def forest_share_quantiles_approx(spark: SparkSession, base_dir: str, year: int = END) -> DataFrame:
    """Quartile estimates of the end-year shares counted by the fixed bands."""
    forest, land, _ = _inputs(spark, base_dir)
    shares = panel.band_shares(forest, land, year)
    return approx_quantiles(shares, "share", [0.25, 0.5, 0.75], ["q25_est", "q50_est", "q75_est"], count_name="pairs")


def world_vs_territory_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return panel.world_vs_territories(tables.forest_area(spark, base_dir))


def panel_duplicate_country_years(spark: SparkSession, base_dir: str) -> DataFrame:
    forest, land, _ = _inputs(spark, base_dir)
    return panel.duplicate_keys(forest, "forest_area", panel.FOREST).unionByName(
        panel.duplicate_keys(land, "land_area", panel.LAND_MI)
    )


def panel_unmatched_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    forest, _, regions = _inputs(spark, base_dir)
    return panel.unmatched_names(forest, regions)


def forest_panel_ingest(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Check the three declared schemas, then store each table unchanged as one staging set."""
    forest, land, regions = _inputs(spark, base_dir)
    run = publish_set(spark, STAGING_SET, {"forest_area": forest, "land_area": land, "regions": regions}, root)
    return run_manifest(spark, STAGING_SET, run, root).select("table_name", "row_count")


def merge_revisions(spark: SparkSession, base_dir: str, names: dict[str, str], root: str | None = None) -> dict[str, DataFrame]:
    """Merge delivered revisions into panels keyed by code and year, and return the merged panels.

    ``names`` maps each panel to its table of revisions. The revision with the largest number counts,
    whatever order they arrive in, also if it withdraws the value. Each source folder has panels of its
    own, and all of them are committed as one set.
    """
    place, merged = state_of(PANEL_SET, base_dir), {}
    for panel_name, revisions in names.items():
        keyed = tables.read_table(spark, base_dir, revisions).withColumn("__key", F.struct("country_code", "year"))
        earlier = read_published(spark, place, panel_name, root)
        if earlier is not None:
            earlier = earlier.withColumn("__key", F.struct("country_code", "year"))
        merged[panel_name] = upsert_latest(earlier, keyed, "__key", "revision_id").drop("__key")
    others = {name: read_published(spark, place, name, root) for name in PANELS if name not in names}
    run = publish_set(spark, place, {**merged, **{name: table for name, table in others.items() if table is not None}}, root)
    return {name: read_published(spark, place, name, root, run_id=run) for name in names}


def forest_panel_upsert(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The forest and land panels with all revisions merged in: one row per code and year that either has."""
    merged = merge_revisions(spark, base_dir, PANELS, root)
    forest, land = merged["forest_area"], merged["land_area"].withColumnRenamed("country_name", "land_country_name")
    both = forest.join(land, ["country_code", "year"], "full")
    return both.select("country_code", F.coalesce("country_name", "land_country_name").alias("country_name"), "year", panel.FOREST, panel.LAND_MI)


def forest_panel_fill(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Every territory's forest area in every year of the panel, reported or derived from the nearest reports."""
    forest = merge_revisions(spark, base_dir, {"forest_area": PANELS["forest_area"]}, root)["forest_area"]
    run = publish_set(spark, FILLED_SET, {"forest_area": complete_series(forest, "country_code", "year", panel.FOREST)}, root)
    return read_published(spark, FILLED_SET, "forest_area", root, run_id=run)


def forest_change_by_period(
    spark: SparkSession, base_dir: str, periods: Sequence[tuple[int, int]] = ((1990, 2000), (2000, 2010), (2010, 2020)), root: str | None = None
) -> DataFrame:
    """Forest change per region over any periods, overlapping ones too: net change, gross loss and gain, yearly rate."""
    filled = forest_panel_fill(spark, base_dir, root).where(F.col(panel.FOREST).isNotNull())
    regions = tables.regions(spark, base_dir).where(F.col("region") != presets.WORLD_REGION).select("country_code", "region")
    changes = change_by_period(filled.join(regions, "country_code"), "region", "country_code", "year", panel.FOREST, periods)
    return changes.select(
        "region",
        "start_year",
        "end_year",
        F.col("start_value").alias("start_sqkm"),
        F.col("end_value").alias("end_sqkm"),
        F.col("net_change").alias("net_change_sqkm"),
        F.col("gross_loss").alias("gross_loss_sqkm"),
        F.col("gross_gain").alias("gross_gain_sqkm"),
        "annual_change_percent",
    )


def forest_trend_test(spark: SparkSession, base_dir: str, limit: float = 1.96, root: str | None = None) -> DataFrame:
    """Whether each territory's forest steadily grows or shrinks, beyond yearly noise, and its typical yearly change.

    A trend is named if the standard score of the Mann-Kendall test is beyond ``limit``; 1.96 errs in 5% of the
    series without a trend.
    """
    forest = merge_revisions(spark, base_dir, {"forest_area": PANELS["forest_area"]}, root)["forest_area"]
    found = trend_test(forest, "country_code", "year", panel.FOREST).withColumnRenamed("slope", "slope_sqkm")
    return found.withColumn("trend", F.when(F.col("z") > limit, "gain").when(F.col("z") < -limit, "loss").otherwise("none"))


def forest_revision_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest share per region and year by the first figures and by the current ones, and the territories that were revised."""
    measures = {"forest_revisions": panel.FOREST, "land_revisions": panel.LAND_MI}
    delivered = None
    for name, value in measures.items():
        flags = [F.lit(value == other).alias(f"has_{other}") for other in measures.values()]
        values = [(F.col(other) if value == other else F.lit(None).cast("double")).alias(other) for other in measures.values()]
        rows = tables.read_table(spark, base_dir, name).select("country_code", "year", "revision_id", *values, *flags)
        delivered = rows if delivered is None else delivered.unionByName(rows)
    values = first_and_current(delivered, ["country_code", "year"], "revision_id", list(measures.values()))
    regions = tables.regions(spark, base_dir).where(F.col("region") != presets.WORLD_REGION).select("country_code", "region")
    forest_revised, land_revised = F.col(f"{panel.FOREST}_revised"), F.col(f"{panel.LAND_MI}_revised")
    share = lambda at: share_percent(F.sum(f"{at}_{panel.FOREST}"), F.sum(sq_mi_to_sq_km(F.col(f"{at}_{panel.LAND_MI}"))))
    sums = values.join(regions, "country_code").groupBy("region", "year").agg(
        share("first").alias("first_percent"),
        share("current").alias("current_percent"),
        F.count_if(F.coalesce(forest_revised, F.lit(False)) | F.coalesce(land_revised, F.lit(False))).alias("revised_territories"),
        F.count(forest_revised).alias("forest_rows"),
        F.count(land_revised).alias("land_rows"),
    )
    # Sums of the same numbers can differ in their last digits.
    change = F.when(F.col("revised_territories") == 0, 0.0).otherwise(F.col("current_percent") - F.col("first_percent"))
    return sums.where("forest_rows > 0 and land_rows > 0").select(
        "region", "year", "first_percent", "current_percent", change.alias("change_points"), "revised_territories"
    )


def broken_panel_rules() -> Column:
    """Every rule that keeps a panel row, joined to its ``region``, out of the forest star; an empty array if it conforms."""
    forest, land = F.col(panel.FOREST), F.col(panel.LAND_KM)
    rules = {
        "territory unknown": F.col("region").isNull(),
        "forest area missing": forest.isNull(),
        "land area missing": land.isNull(),
        "forest area negative": forest < 0,
        "land area not positive": land <= 0,
        "forest area above land area": forest > land,
    }
    return F.filter(F.array(*[F.when(rule, name) for name, rule in rules.items()]), lambda name: name.isNotNull())


TERRITORY_CONTRACT = load.Contract("territory", not_null=["country_code", "country_name", "region"], primary_key="territory_id", unique=[["country_code"]])
FOREST_FACT_CONTRACT = load.Contract("forest_snapshot", not_null=["territory_id", "year", panel.FOREST, panel.LAND_KM], unique=[["territory_id", "year"]])


def forest_star_load(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Publish the merged panel as a star of territories and yearly areas, and return the fact joined to its territories.

    World rows have a table of their own. Rows of unknown territories and rows with missing or impossible areas go to the
    quarantine with all rules they break. Names come from the regions table, however deliveries spell them. The
    tables, with a report of the rows read, set apart, quarantined and published, are one set, which each load
    replaces; a key that isn't unique stops the load before that.
    """
    rows = panel.land_sqkm(forest_panel_upsert(spark, base_dir, root)).select("country_code", "year", panel.FOREST, panel.LAND_KM)
    rows = rows.join(tables.regions(spark, base_dir), "country_code", "left").withColumn("broken", broken_panel_rules())
    judged, is_world = materialize(rows), F.col("country_code") == presets.WORLD_CODE
    good = judged.where(~is_world & (F.size("broken") == 0))
    territory = materialize(load.build_dimension(good, ["country_code", "country_name", "region", "income_group"], "territory_id"))
    fact = good.select("country_code", "year", panel.FOREST, panel.LAND_KM).join(territory.select("territory_id", "country_code"), "country_code")
    fact = materialize(fact.select("territory_id", "year", panel.FOREST, panel.LAND_KM))
    if not all(load.contract_holds(load.check_contract(t, c)) for t, c in ((territory, TERRITORY_CONTRACT), (fact, FOREST_FACT_CONTRACT))):
        raise ValueError("the forest star breaks its contracts; nothing was published")
    areas = ["country_code", "year", panel.FOREST, panel.LAND_KM]
    report = judged.agg(
        F.count("*").alias("read"),
        F.count_if(is_world).alias("world"),
        F.count_if(~is_world & (F.size("broken") > 0)).alias("quarantined"),
        F.count_if(~is_world & (F.size("broken") == 0)).alias("published"),
    )
    parts = {
        "territory": territory,
        "forest_snapshot": fact,
        "world": judged.where(is_world).select(*areas),
        "quarantine": judged.where(~is_world & (F.size("broken") > 0)).select(*areas, "broken"),
        "load_report": report,
    }
    published = PinnedSet(spark, STAR_SET, root, publish_set(spark, STAR_SET, parts, root))
    star = published.table("forest_snapshot").join(published.table("territory"), "territory_id")
    return star.select("territory_id", "country_code", "country_name", "region", "income_group", "year", panel.FOREST, panel.LAND_KM)


REPORT_SECTIONS = {
    "land_area_sqkm_load": lambda f, lnd, r, s, e: panel.land_sqkm(lnd),
    "forestation_world_summary": lambda f, lnd, r, s, e: panel.world_summary(f, lnd, s, e),
    "region_forest_share": lambda f, lnd, r, s, e: panel.group_share(f, lnd, r, s, e),
    "country_forest_gain_rank": lambda f, lnd, r, s, e: panel.rank_absolute_gain(f, s, e),
    "country_forest_percent_gain_rank": lambda f, lnd, r, s, e: panel.rank_percent_gain(f, s, e),
    "country_forest_loss_rank": lambda f, lnd, r, s, e: panel.rank_absolute_loss(f, r, s, e),
    "country_forest_percent_loss_rank": lambda f, lnd, r, s, e: panel.rank_percent_loss(f, r, s, e),
    "forest_share_quartile_counts": lambda f, lnd, r, s, e: panel.band_counts(f, lnd, e),
    "high_forest_countries": lambda f, lnd, r, s, e: panel.band_members(f, lnd, r, e),
    "forestation_level_counts": lambda f, lnd, r, s, e: panel.band_crosstab(f, lnd, s, e),
    "largest_forest_by_region_income": lambda f, lnd, r, s, e: panel.top_per_group(f, r, [s, e]),
}


def forestation_report_build(
    spark: SparkSession, base_dir: str, start: int = START, end: int = END, root: str | None = None
) -> DataFrame:
    """Compute every report section and publish them together; returns each section's row count."""
    forest, land, regions = _inputs(spark, base_dir)
    sections = {name: build(forest, land, regions, start, end) for name, build in REPORT_SECTIONS.items()}
    run = publish_set(spark, REPORT_SET, sections, root)
    return run_manifest(spark, REPORT_SET, run, root).select("table_name", "row_count")
