"""Employee feed jobs: profiling, validation, cleaning, quarantine and the star-schema load.

Every job takes the Spark session and the folder holding the input tables, reads the raw feed
by its declared schema, and returns a DataFrame; jobs that publish tables write them as one
committed set (see :mod:`stewardry.sources.publish`) and return what they published.
``as_of`` pins the run's reference time; by default it comes from the session setting
``spark.stewardry.asOf`` or the preset reporting date.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.functions import presets
from stewardry.functions.dates import resolve_as_of
from stewardry.functions.numeric import checked_smallint
from stewardry.functions.text import strip_honorific, strip_suffix
from stewardry.operators import clean, load, profile, validate
from stewardry.operators.latest import latest_per_key, split_repeated
from stewardry.sources import tables
from stewardry.sources.publish import materialize, publish_set, read_published, run_manifest, state_of

log = logging.getLogger(__name__)

STAR_SET = "employee_star"
QUARANTINE_SET = "employee_quarantine"
CLEAN_SET = "employee_clean"
STAGING_SET = "employee_staging"
UPSERT_SET = "employee_upsert"


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.hr_raw(spark, base_dir)


def _staged(spark: SparkSession, base_dir: str, as_of: str | None) -> DataFrame:
    return clean.stage_employees(_raw(spark, base_dir), resolve_as_of(spark, as_of))


def _log_report(report: DataFrame, what: str) -> list:
    rows = [r for r in report.collect() if r["violations"]]
    for r in rows:
        log.warning("%s: %s %s on %s: %d rows", what, r["table_name"], r["rule"], r["column_name"], r["violations"])
    return rows


# --- cleaning steps, each on its own -------------------------------------------------------


def hr_fill_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL salary becomes 0 and NULL rating 'Unknown'; every other value is kept."""
    return clean.fill_defaults(_raw(spark, base_dir))


def hr_completed_years(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Experience recomputed as whole years from hire date to ``as_of``, beside the raw value."""
    raw = _raw(spark, base_dir).withColumn("experience_years_raw", F.col("experience_years"))
    done = clean.completed_years(raw, resolve_as_of(spark, as_of))
    return done.select("employee_id", "full_name", "hire_date", "experience_years_raw", "experience_years")


def _name_change(spark: SparkSession, base_dir: str, change) -> DataFrame:
    raw = _raw(spark, base_dir)
    return raw.select("employee_id", F.col("full_name").alias("full_name_raw"), change("full_name").alias("full_name"))


def hr_strip_honorifics(spark: SparkSession, base_dir: str) -> DataFrame:
    """One leading honorific removed, with literal dots, after trimming."""
    return _name_change(spark, base_dir, lambda c: strip_honorific(c, strict=True))


def hr_strip_honorifics_reference(spark: SparkSession, base_dir: str) -> DataFrame:
    """The original honorific pattern as written, for comparison with the intended rule."""
    return _name_change(spark, base_dir, lambda c: strip_honorific(c, strict=False))


def hr_strip_suffixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One trailing whitespace-preceded suffix removed, with literal dots."""
    return _name_change(spark, base_dir, lambda c: strip_suffix(c, strict=True))


def hr_strip_suffixes_reference(spark: SparkSession, base_dir: str) -> DataFrame:
    """The original suffix pattern as written (missing backslash included)."""
    return _name_change(spark, base_dir, lambda c: strip_suffix(c, strict=False))


def hr_strip_honorifics_fixpoint(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leading honorifics removed until none is left, with the number removed."""
    raw = _raw(spark, base_dir).withColumn("full_name_raw", F.col("full_name"))
    out = clean.strip_honorifics_fixpoint(raw)
    return out.select("employee_id", "full_name_raw", "full_name", "removed")


def hr_normalize_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names trimmed; categorical text trimmed and lower-cased."""
    return clean.normalize_text(_raw(spark, base_dir))


def hr_staging_clean(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """The whole cleaning sequence over every raw row."""
    return _staged(spark, base_dir, as_of)


def hr_experience_smallint_check(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Rows whose recomputed experience would stop the load (NULL or outside SMALLINT)."""
    recomputed = clean.recompute_experience(_raw(spark, base_dir), resolve_as_of(spark, as_of))
    return validate.find_smallint_overflow(recomputed)


def hr_cleaning_audit(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Per cleaned column, how many rows the cleaning changed and how many NULLs it filled.

    Raw and cleaned values come from the same projection of the same row, so no join is
    needed; one aggregate counts every column.
    """
    audited = [
        "salary",
        "performance_rating",
        "experience_years",
        "full_name",
        "department",
        "job_title",
        "status",
        "work_mode",
        "country",
        "city",
        "job_level",
    ]
    raw = _raw(spark, base_dir)
    kept = raw.withColumns({f"__raw_{c}": F.col(c) for c in audited})
    staged = clean.stage_employees(kept, resolve_as_of(spark, as_of))
    entries = []
    for c in audited:
        before, after = F.col(f"__raw_{c}"), F.col(c).cast(raw.schema[c].dataType)
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count_if(~before.eqNullSafe(after)).alias("changed_rows"),
                F.count_if(before.isNull() & after.isNotNull()).alias("filled_nulls"),
            )
        )
    return (
        staged.agg(F.array(*entries).alias("a"))
        .select(F.inline("a"))
        .where(F.col("changed_rows") > 0)
        .select("column_name", F.col("changed_rows").cast("long"), F.col("filled_nulls").cast("long"))
    )


# --- profiling -----------------------------------------------------------------------------


def hr_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared type facts and observed longest text and NULLs, per stored column."""
    stored = spark.read.parquet(tables.table_path(base_dir, "hr_raw"))
    return profile.profile_schema(stored)


def hr_shape_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.profile_shape(_raw(spark, base_dir))


def hr_shape_profile_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.profile_shape_approx(_raw(spark, base_dir))


def hr_null_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.profile_null_rates(_raw(spark, base_dir))


def hr_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.profile_value_counts(_raw(spark, base_dir))


def hr_feed_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each week of the feed compared with the week before, column by column, to notice changes in the source."""
    return profile.weekly_drift(_raw(spark, base_dir), "extracted_at", presets.VALUE_COUNT_COLUMNS, ["salary", "age", "experience_years"])


def hr_numeric_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.profile_numeric(_raw(spark, base_dir))


def hr_salary_median_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median salary within a small rank error, from mergeable sketches."""
    return profile.approx_quantiles(
        _raw(spark, base_dir), "salary", [0.5], ["median_salary_est"], count_name="salaries"
    )


def salary_quantiles_by_level_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Salary deciles and quartiles per trimmed, lower-cased job level."""
    raw = _raw(spark, base_dir).withColumn("job_level", F.lower(F.trim("job_level"))).where(
        F.col("job_level").isNotNull()
    )
    return profile.approx_quantiles(
        raw, "salary", [0.1, 0.25, 0.5, 0.75, 0.9], ["p10", "p25", "p50", "p75", "p90"], by=["job_level"]
    )


# --- validation ----------------------------------------------------------------------------


def hr_duplicate_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate.find_duplicate_keys(_raw(spark, base_dir))


def hr_future_hires(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    return validate.find_future_dates(_raw(spark, base_dir), resolve_as_of(spark, as_of))


def hr_hire_year_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate.find_year_mismatch(_raw(spark, base_dir))


def hr_shared_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate.find_shared_values(_raw(spark, base_dir))


def hr_impossible_experience(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate.find_impossible_experience(_raw(spark, base_dir))


def hr_title_level_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate.find_keyword_conflicts(_raw(spark, base_dir))


def hr_salary_zscore_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate.find_zscore_outliers(_raw(spark, base_dir))


def hr_salary_outliers_iterative(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate.find_outliers_iterative(_raw(spark, base_dir))


def hr_long_values(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    return validate.find_long_values(_staged(spark, base_dir, as_of))


def hr_validation_summary(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """One violation count per validation rule, for a data-quality dashboard.

    The four row rules share one aggregate over one scan; the grouped rules each add one
    aggregate. Only counts leave the executors.
    """
    as_of = resolve_as_of(spark, as_of)
    raw = _raw(spark, base_dir)

    def count_of(df: DataFrame, rule: str, value=None) -> DataFrame:
        agg = F.count(F.lit(1)) if value is None else F.coalesce(F.sum(value), F.lit(0))
        return df.agg(agg.cast("long").alias("violations")).select(F.lit(rule).alias("rule"), "violations")

    future = F.col("hire_date").cast("timestamp_ntz") > F.lit(as_of).cast("timestamp_ntz")
    mismatch = F.year("hire_date") != F.col("year")
    impossible = (
        (F.col("experience_years") > F.col("age") - F.lit(presets.MIN_WORKING_AGE))
        | (F.col("age") < F.lit(presets.MIN_WORKING_AGE))
        | (F.col("experience_years") < 0)
    )
    conflict = validate.keyword_conflict()
    row_rules = raw.agg(
        F.count_if(F.coalesce(future, F.lit(False))).alias("future_hires"),
        F.count_if(F.coalesce(mismatch, F.lit(False))).alias("year_mismatch"),
        F.count_if(F.coalesce(impossible, F.lit(False))).alias("impossible_experience"),
        F.count_if(F.coalesce(conflict, F.lit(False))).alias("title_level_conflict"),
    ).select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations"))
                    for r in ["future_hires", "year_mismatch", "impossible_experience", "title_level_conflict"]
                ]
            )
        )
    )
    parts = [
        count_of(validate.find_duplicate_keys(raw), "duplicate_ids", F.col("occurrences")),
        row_rules,
        count_of(validate.find_shared_values(raw), "shared_names"),
        count_of(validate.find_zscore_outliers(raw), "salary_outlier"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- latest record and upsert --------------------------------------------------------------


def hr_latest_record_per_employee(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per non-NULL id, the most recently extracted record and how many records the id has."""
    return latest_per_key(_raw(spark, base_dir), "employee_id", "extracted_at", count_col="records")


def hr_clean_upsert(
    spark: SparkSession, base_dir: str, as_of: str | None = None, root: str | None = None
) -> DataFrame:
    """Merge the feed into the clean table keyed by id: the newest valid record wins.

    Records count by extraction time, so applying one again, or an older one late, changes nothing.
    Experience depends on ``as_of``, and with it whether a record is valid. The state therefore keeps
    the newest record per id and hire date that no other rule rejects, and each run picks the valid
    ones among them anew. Only records whose id has several are moved for that.

    Rejected rows are appended to the quarantine with the place they are stored at, which tells a row
    that was applied before from a repeated one. Each source folder has a state of its own; its three
    tables are committed as one set.
    """
    as_of = resolve_as_of(spark, as_of)
    state = state_of(UPSERT_SET, base_dir)
    columns = load.CLEAN_COLUMNS + ["extracted_at"]
    place = F.struct(*(F.col(f"_metadata.{c}") for c in ("file_modification_time", "file_path", "row_index")))
    staged = clean.stage_employees(_raw(spark, base_dir).select("*", place.alias("stored_at")), as_of)

    undated = F.col("hire_date").isNull() & (F.col("experience_years") < 0)
    lasting = [rule for rule in presets.QUARANTINE_REASONS if rule[1] != "experience_negative"]
    records = staged.where(F.col("employee_id").isNotNull() & ~load.rejected(lasting) & ~F.coalesce(undated, F.lit(False)))
    records = records.select(*columns)
    earlier = read_published(spark, state, "records", root)
    if earlier is not None:
        records = earlier.select(*columns).unionByName(records)
    several, single = split_repeated(materialize(records), "employee_id")
    several = several.withColumn("__key", F.struct("employee_id", "hire_date"))
    several = materialize(latest_per_key(several, "__key", "extracted_at").drop("__key"))

    def valid(rows: DataFrame) -> DataFrame:
        return clean.cast_checked(clean.completed_years(rows, as_of), "experience_years").where(~load.rejected())

    merged = valid(single).unionByName(latest_per_key(valid(several), "employee_id", "extracted_at"))

    bad = staged.where(load.rejected()).select(
        "employee_id", "full_name", load.error_reason().alias("error_reason"), "extracted_at", "stored_at"
    )
    quarantined = read_published(spark, state, "quarantine", root)
    if quarantined is not None:
        bad = quarantined.unionByName(bad.join(quarantined.select("stored_at"), "stored_at", "left_anti"))
    run = publish_set(spark, state, {"clean": merged, "records": single.unionByName(several), "quarantine": bad}, root)
    return read_published(spark, state, "clean", root, run_id=run)


def hr_raw_ingest(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Check the declared schema, then store the raw feed unchanged as the staging table."""
    raw = _raw(spark, base_dir)
    run = publish_set(spark, STAGING_SET, {"hr_raw": raw}, root)
    return read_published(spark, STAGING_SET, "hr_raw", root, run_id=run)


# --- quarantine, clean table and star schema -------------------------------------------------


@dataclass
class EmployeeLoad:
    """The intermediates of one employee load; every table it publishes is a projection of them.

    ``accepted_unchecked`` and the dimensions are stored tables. The dimensions are missing from loads
    that only need accepted rows.
    """

    rejected: DataFrame
    accepted_unchecked: DataFrame
    department: DataFrame | None = None
    location: DataFrame | None = None

    @cached_property
    def quarantine(self) -> DataFrame:
        """The numbered quarantine table, built only by jobs that publish or check it."""
        return load.number_quarantine(self.rejected)

    @cached_property
    def accepted(self) -> DataFrame:
        return self.accepted_unchecked.withColumns({c: checked_smallint(F.col(c), c) for c in ("year", "age")})

    @cached_property
    def employee(self) -> DataFrame:
        return load.build_entity_dimension(self.accepted)

    def placed(self, rows: DataFrame | None = None) -> DataFrame:
        """Accepted rows with the ids of their dimensions."""
        return load.attach_dimension_ids(self.accepted if rows is None else rows, self.department, self.location)

    @cached_property
    def fact(self) -> DataFrame:
        return self.placed().where(load.in_star()).select(*load.FACT_COLUMNS)

    def star_rows(self) -> DataFrame:
        """The fact joined back to its dimensions."""
        return self.placed().where(load.in_star()).select(*load.STAR_COLUMNS)

    def clean_report(self) -> DataFrame:
        return load.check_contract(self.accepted_unchecked, load.CLEAN_CONTRACT)

    def star_report(self, with_clean: bool = False, with_quarantine: bool = True) -> DataFrame:
        """Contract violations of the star, and of the clean table and the quarantine if asked for.

        Clean table, employee dimension and fact are row-for-row views of the accepted rows with their
        ids, so one grouped pass by employee id checks all three.
        """
        views = [load.KeyedView(load.EMPLOYEE_CONTRACT), load.KeyedView(load.FACT_CONTRACT, rows=load.in_star())]
        if with_clean:
            views.insert(0, load.KeyedView(load.CLEAN_CONTRACT))
        parts = [
            load.check_contracts_by_key(self.placed(self.accepted_unchecked), views),
            load.check_contract(self.department, load.DEPARTMENT_CONTRACT),
            load.check_contract(self.location, load.LOCATION_CONTRACT),
        ]
        if with_quarantine:
            parts.insert(0, load.check_contract(self.quarantine, load.QUARANTINE_CONTRACT))
        return reduce(DataFrame.unionByName, parts)

    def star_tables(self) -> dict[str, DataFrame]:
        """The tables that are published together, or not at all."""
        return {
            "clean": self.accepted.select(*load.CLEAN_COLUMNS),
            "department": self.department,
            "location": self.location,
            "employee": self.employee,
            "employee_snapshot": self.fact,
        }


def plan_employee_load(spark: SparkSession, base_dir: str, as_of: str | None = None, dims: bool = True) -> EmployeeLoad:
    """Stage, quarantine and accept once, then derive dimensions and fact from the accepted rows.

    Staging is one narrow projection of the raw scan, so it is recomputed by its two consumers
    (the quarantine rules read only a few columns) rather than written out as a full copy of
    the raw table. The rejected rows and the accepted rows feed several outputs each, so they
    are cut into the checkpoint folder once instead of being recomputed per consumer.
    """
    as_of, raw = resolve_as_of(spark, as_of), _raw(spark, base_dir)

    def stage(rows: DataFrame) -> DataFrame:
        return clean.stage_employees(rows, as_of)

    rejected = materialize(load.rejected_rows(stage(raw), as_of))
    accepted = materialize(load.accept_staged(raw, stage, rejected).select(*load.CLEAN_COLUMNS))
    if not dims:
        return EmployeeLoad(rejected, accepted)
    return EmployeeLoad(
        rejected, accepted, materialize(load.build_department_dimension(accepted)), materialize(load.build_location_dimension(accepted))
    )


def hr_quarantine_load(spark: SparkSession, base_dir: str, as_of: str | None = None, root: str | None = None) -> DataFrame:
    """Quarantine rejected rows with their reasons; constraint breaches are reported, not blocking."""
    as_of = resolve_as_of(spark, as_of)
    staged = clean.stage_employees(_raw(spark, base_dir), as_of)
    quarantine = materialize(load.quarantine_rows(staged, as_of))
    report = load.check_contract(quarantine, load.QUARANTINE_CONTRACT)
    _log_report(report, "quarantine")
    run = publish_set(spark, QUARANTINE_SET, {"quarantine": quarantine, "quarantine_contract": report}, root)
    return read_published(spark, QUARANTINE_SET, "quarantine", root, run_id=run)


def hr_quarantine_reason_counts(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Quarantined rows and distinct employees per combined reason."""
    as_of = resolve_as_of(spark, as_of)
    staged = clean.stage_employees(_raw(spark, base_dir), as_of)
    bad = staged.where(load.rejected()).select("employee_id", load.error_reason().alias("error_reason"))
    return bad.groupBy("error_reason").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("employee_id").alias("employees")
    )


def hr_clean_employees_load(
    spark: SparkSession, base_dir: str, as_of: str | None = None, root: str | None = None
) -> DataFrame:
    """Accepted rows; the clean table is written only when its contract holds."""
    plan = plan_employee_load(spark, base_dir, as_of, dims=False)
    report = plan.clean_report()
    if _log_report(report, "clean"):
        log.warning("clean table not written: contract broken")
    else:
        publish_set(spark, CLEAN_SET, {"clean": plan.accepted}, root)
    return plan.accepted


def hr_clean_contract_check(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    plan = plan_employee_load(spark, base_dir, as_of, dims=False)
    return plan.clean_report().select("rule", "column_name", "violations")


def hr_load_reconciliation(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Every raw row accounted for: quarantined, accepted, or excluded with a quarantined twin.

    One count per id, combined before the shuffle, tells all of it: an id with a rejected row is
    quarantined, and a NULL id never is. A rejected row without an id is therefore accepted as well;
    ``null_id_quarantined`` tells how many rows count twice for that reason.
    """
    staged = clean.stage_employees(_raw(spark, base_dir), resolve_as_of(spark, as_of))
    per_id = staged.groupBy("employee_id").agg(F.count(F.lit(1)).alias("rows"), F.count_if(load.rejected()).alias("bad"))
    no_id, rows, bad = F.col("employee_id").isNull(), F.col("rows"), F.col("bad")
    excluded = ~no_id & (bad > 0)
    counts = {
        "raw_rows": rows,
        "quarantined_rows": bad,
        "accepted_rows": F.when(~excluded, rows),
        "excluded_valid_rows": F.when(excluded, rows - bad),
        "null_id_quarantined": F.when(no_id, bad),
        "null_id_accepted": F.when(no_id, rows),
        "repeated_accepted_ids": F.when(~excluded & ~no_id & (rows > 1), 1),
    }
    return per_id.agg(*(F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(name) for name, value in counts.items()))


def department_dimension(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    plan = plan_employee_load(spark, base_dir, as_of)
    _log_report(load.check_contract(plan.department, load.DEPARTMENT_CONTRACT), "department")
    return plan.department


def location_dimension(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    plan = plan_employee_load(spark, base_dir, as_of)
    _log_report(load.check_contract(plan.location, load.LOCATION_CONTRACT), "location")
    return plan.location


def employee_dimension(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    plan = plan_employee_load(spark, base_dir, as_of, dims=False)
    _log_report(load.check_contract(plan.employee, load.EMPLOYEE_CONTRACT), "employee")
    return plan.employee


def employee_snapshot_fact(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    plan = plan_employee_load(spark, base_dir, as_of)
    _log_report(load.check_contract(plan.fact, load.FACT_CONTRACT), "employee_snapshot")
    return plan.fact


def star_schema_contract_check(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    return plan_employee_load(spark, base_dir, as_of).star_report()


def publish_employee_star(plan: EmployeeLoad, root: str | None = None) -> str:
    """Publish quarantine always, and the clean table with the star only if every contract holds."""
    broken = _log_report(plan.star_report(with_clean=True), "load")
    held = all(r["table_name"] == "quarantine" for r in broken)
    tables_ = {name: table if held else None for name, table in plan.star_tables().items()}
    return publish_set(plan.rejected.sparkSession, STAR_SET, {"quarantine": plan.quarantine, **tables_}, root)


def hr_star_schema_load(spark: SparkSession, base_dir: str, as_of: str | None = None, root: str | None = None) -> DataFrame:
    """The whole load, published as one set; returns the fact joined back to its dimensions."""
    plan = plan_employee_load(spark, base_dir, as_of)
    publish_employee_star(plan, root)
    return plan.star_rows()


def hr_star_schema_rerun(spark: SparkSession, base_dir: str, as_of: str | None = None, root: str | None = None) -> DataFrame:
    """Run the whole load again; returns the row count of each table of the committed set."""
    plan = plan_employee_load(spark, base_dir, as_of)
    run = publish_employee_star(plan, root)
    return run_manifest(spark, STAR_SET, run, root).select("table_name", "row_count")


def _placed_employees(spark: SparkSession, base_dir: str, as_of: str | None) -> DataFrame:
    """Accepted rows that the star schema can hold: those with a department, a country and a city."""
    accepted = plan_employee_load(spark, base_dir, as_of, dims=False).accepted
    return accepted.dropna(subset=["department", "country", "city"])


def salary_by_department_level(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Pay summary per department and level over the star rows; exact medians per group."""
    rows = _placed_employees(spark, base_dir, as_of)
    return rows.groupBy("department", "job_level").agg(
        F.count(F.lit(1)).alias("employees"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        F.round(F.avg(F.col("salary").cast("double")), 2).alias("avg_salary"),
        F.percentile(F.col("salary"), F.lit(0.5)).cast("double").alias("median_salary"),
    )


def hr_attrition_by_department(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Leavers per cleaned department among accepted employees, for retention reviews.

    headcount counts accepted rows per department (NULL is a group); leavers are rows whose
    status is 'resigned' or 'terminated'; attrition_percent = leavers / headcount x 100, rounded
    to 2 places. One aggregate over the accepted rows.
    """
    plan = plan_employee_load(spark, base_dir, as_of, dims=False)
    leaver = F.col("status").isin(list(presets.LEAVER_STATUSES))
    counts = plan.accepted_unchecked.groupBy("department").agg(
        F.count(F.lit(1)).alias("headcount"), F.count_if(leaver).alias("leavers")
    )
    return counts.select(
        "department",
        "headcount",
        F.col("leavers").cast("long"),
        F.round(F.col("leavers") / F.col("headcount") * F.lit(100.0), 2).alias("attrition_percent"),
    )


def headcount_by_location_mode(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    rows = _placed_employees(spark, base_dir, as_of)
    return rows.groupBy("country", "city", "work_mode").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.count_if(F.col("status") == F.lit("active")).cast("long").alias("active"),
    )
