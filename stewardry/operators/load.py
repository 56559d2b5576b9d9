"""Quarantine, acceptance, contract checks and the star schema of the employee load."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stewardry.functions import presets
from stewardry.functions.dates import as_of_timestamp
from stewardry.functions.numeric import checked_smallint, in_smallint
from stewardry.operators.keys import exclude_keys, split_by_key
from stewardry.operators.ordering import Key, dense_ids
from stewardry.operators.validate import keyword_conflict
from stewardry.sources.publish import materialize

CLEAN_COLUMNS = [
    "employee_id",
    "full_name",
    "department",
    "job_title",
    "hire_date",
    "performance_rating",
    "experience_years",
    "status",
    "work_mode",
    "salary",
    "year",
    "country",
    "city",
    "age",
    "job_level",
]

EMPLOYEE_DIM_COLUMNS = ["employee_id", "full_name", "age", "job_title", "job_level", "hire_date", "status"]
FACT_COLUMNS = [
    "employee_id",
    "department_id",
    "location_id",
    "salary",
    "performance_rating",
    "experience_years",
    "work_mode",
    "hire_year",
]


def rule_predicates() -> dict[str, Column]:
    """Predicates of the quarantine rules over staged (trimmed, lower-cased) rows."""
    return {
        "salary_not_positive": F.col("salary") <= F.lit(0),
        "rating_unknown": F.col("performance_rating") == F.lit("unknown"),
        "experience_negative": F.col("experience_years") < F.lit(0),
        "junior_executive_title": keyword_conflict(),
    }


def _holds(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def rejected(rules=presets.QUARANTINE_REASONS) -> Column:
    """True when any rejecting rule holds."""
    preds = rule_predicates()
    cond = F.lit(False)
    for _, name, rejects in rules:
        if rejects:
            cond = cond | _holds(preds[name])
    return cond


def error_reason(rules=presets.QUARANTINE_REASONS) -> Column:
    """The texts of every rule that holds, concatenated in rule order."""
    preds = rule_predicates()
    return F.concat_ws("", *[F.when(_holds(preds[name]), F.lit(text)) for text, name, _ in rules])


def constraint_rules() -> dict[str, Column]:
    """Predicates of all that keeps a staged row out of a checked star: rejecting rules and declared constraints."""
    preds = rule_predicates()
    rules = {name: preds[name] for _, name, rejects in presets.QUARANTINE_REASONS if rejects}
    rules["employee_id placeholder"] = F.col("employee_id") == presets.PLACEHOLDER_ID
    rules |= {f"{c} missing": F.col(c).isNull() for c in [*CLEAN_COLUMNS, "extracted_at"]}
    rules |= {f"{c} too long": F.length(c) > limit for c, limit in CLEAN_CONTRACT.max_length.items()}
    rules |= {f"{c} out of range": ~in_smallint(F.col(c)) for c in CLEAN_CONTRACT.smallint}
    return {name: _holds(rule) for name, rule in rules.items()}


def broken_constraints() -> Column:
    """The names of the :func:`constraint_rules` that a staged row breaks, an empty array for rows that conform."""
    return F.filter(F.array(*[F.when(rule, name) for name, rule in constraint_rules().items()]), lambda name: name.isNotNull())


def conforming_rows(staged: DataFrame) -> DataFrame:
    """Rows without broken constraints, in the types of the clean table, with their time of extraction.

    Rows that were judged before have the names of these in ``broken``; others are tested without naming them.
    """
    good = F.size("broken") == 0 if "broken" in staged.columns else ~reduce(or_, constraint_rules().values())
    return staged.where(good).select(*[F.col(c).cast("smallint") if c in CLEAN_CONTRACT.smallint else F.col(c) for c in CLEAN_COLUMNS], "extracted_at")


def rejected_rows(staged: DataFrame, as_of: str) -> DataFrame:
    """Rejected rows with every applicable reason and the run time, not yet numbered."""
    return staged.where(rejected()).select(
        "employee_id",
        "full_name",
        error_reason().alias("error_reason"),
        as_of_timestamp(as_of).alias("failed_at"),
    )


def number_quarantine(bad: DataFrame) -> DataFrame:
    """Rejected rows numbered 1..n by id, name and reason as ``quarantine_id``.

    Numbering is distributed (see :mod:`stewardry.operators.ordering`); quarantine grows with
    the feed, so it is never brought into one partition or broadcast. Rows with equal keys are
    exact copies (the run time is one value), and a re-sent batch can make such a group a large
    share of the feed, so copies are spread over ranges; ``bad`` must come straight from a
    file scan with no shuffle in between, which every caller does.
    """
    return dense_ids(bad, ["employee_id", "full_name", "error_reason"], "quarantine_id", split_copies=True)


def quarantine_rows(staged: DataFrame, as_of: str) -> DataFrame:
    """Rejected rows with every applicable reason, numbered 1..n by id, name and reason."""
    return number_quarantine(rejected_rows(staged, as_of))


def exclude_quarantined(staged: DataFrame, quarantine: DataFrame, key: str = "employee_id") -> DataFrame:
    """Rows whose key was never quarantined; one bad row removes every row with its key.

    An anti-join on the key (never a negated filter). NULL keys are never excluded. The
    quarantined side is reduced to distinct keys and stored first, so that a hot key can be split;
    it may be the quarantine table or simply the rejected rows, as only their keys are read.
    """
    ids = quarantine.select(key).where(F.col(key).isNotNull()).distinct()
    return staged.join(materialize(ids), key, "left_anti")


def accept_staged(raw: DataFrame, stage: Callable[[DataFrame], DataFrame], bad: DataFrame, key: str = "employee_id") -> DataFrame:
    """The staged rows of ``raw`` whose key none of the rejected rows ``bad`` has, as :func:`exclude_quarantined` keeps.

    Rejected rows are told by themselves. So only keys that a rejected row shares with others are looked
    up, and only rows that may hold one of these are shuffled. ``bad`` is a stored table.
    """
    good = F.col(key).isNull() | ~rejected()
    ids = bad.select(key)
    shared = stage(split_by_key(raw, ids, key)[0]).where(good).select(key).distinct().join(ids.distinct(), key, "left_semi")
    return stage(exclude_keys(raw, materialize(shared), key)).where(good)


def accepted_rows(staged: DataFrame, quarantine: DataFrame) -> DataFrame:
    """The clean table's rows: not quarantined, fifteen columns, year and age as checked SMALLINT."""
    kept = exclude_quarantined(staged, quarantine).select(*CLEAN_COLUMNS)
    return kept.withColumns(
        {
            "year": checked_smallint(F.col("year"), "year"),
            "age": checked_smallint(F.col("age"), "age"),
        }
    )


@dataclass(frozen=True)
class Contract:
    """Declared constraints of one published table."""

    table: str
    not_null: Sequence[str] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    smallint: Sequence[str] = ()
    primary_key: str | None = None
    unique: Sequence[Sequence[str]] = ()

    def rules(self) -> list[tuple[str, str]]:
        out = [("not_null", c) for c in self.not_null]
        out += [("max_length", c) for c in self.max_length]
        out += [("smallint_range", c) for c in self.smallint]
        if self.primary_key:
            out.append(("primary_key", self.primary_key))
        out += [("unique", ",".join(u)) for u in self.unique]
        return out


def _text_limits(cols: Sequence[str], overrides: Mapping[str, int] | None = None) -> dict[str, int]:
    limits = {c: presets.TEXT_LIMIT for c in cols}
    limits.update(overrides or {})
    return limits


CLEAN_CONTRACT = Contract(
    table="clean",
    not_null=CLEAN_COLUMNS,
    max_length=_text_limits(
        ["full_name", "employee_id", "department", "job_title", "performance_rating", "status", "work_mode", "country", "city", "job_level"],
        {"full_name": presets.NAME_LIMIT_CLEAN},
    ),
    smallint=["experience_years", "year", "age"],
    primary_key="employee_id",
)

QUARANTINE_CONTRACT = Contract(
    table="quarantine",
    not_null=["quarantine_id", "employee_id", "full_name", "error_reason", "failed_at"],
    max_length=_text_limits(
        ["employee_id", "full_name", "error_reason"],
        {"full_name": presets.NAME_LIMIT_QUARANTINE, "error_reason": presets.REASON_LIMIT},
    ),
    primary_key="quarantine_id",
)

DEPARTMENT_CONTRACT = Contract(
    table="department",
    not_null=["department_id"],
    max_length=_text_limits(["department"]),
    primary_key="department_id",
    unique=[["department"]],
)

LOCATION_CONTRACT = Contract(
    table="location",
    not_null=["location_id", "country", "city"],
    max_length=_text_limits(["country", "city"]),
    primary_key="location_id",
    unique=[["country", "city"]],
)

EMPLOYEE_CONTRACT = Contract(
    table="employee",
    not_null=EMPLOYEE_DIM_COLUMNS,
    max_length=_text_limits(
        ["employee_id", "full_name", "job_title", "job_level", "status"],
        {"full_name": presets.NAME_LIMIT_CLEAN},
    ),
    primary_key="employee_id",
)

FACT_CONTRACT = Contract(
    table="employee_snapshot",
    not_null=FACT_COLUMNS,
    max_length=_text_limits(["employee_id", "performance_rating", "work_mode"]),
    primary_key="employee_id",
)


def _row_rule(contract: Contract, rule: str, col: str, expr: Column | None = None) -> Column:
    c = F.col(col) if expr is None else expr
    if rule == "not_null":
        return c.isNull()
    if rule == "max_length":
        return F.length(c) > F.lit(contract.max_length[col])
    return ~in_smallint(c)


def check_contract(df: DataFrame, contract: Contract) -> DataFrame:
    """Violations per rule and column: ``table_name, rule, column_name, violations``.

    The row rules (NOT NULL, length, SMALLINT range) are counted in one pass without a shuffle. The
    primary key and each UNIQUE rule add one grouped count, which moves nothing but the key and its
    number of rows. Only counts leave the executors.
    """
    spark = df.sparkSession
    row_rules = [(r, c) for r, c in contract.rules() if r in ("not_null", "max_length", "smallint_range")]
    names = [f"__r{i}" for i in range(len(row_rules))]
    counts = [F.count_if(_row_rule(contract, r, c)).alias(n) for (r, c), n in zip(row_rules, names)]
    parts = []
    totals = df.agg(F.count(F.lit(1)).alias("__rows"), *counts)
    entries = [(r, c, F.col(n)) for (r, c), n in zip(row_rules, names)]
    if contract.primary_key:
        k = contract.primary_key
        per_key = df.groupBy(k).agg(F.count(F.lit(1)).alias("__n"))
        broken = F.col(k).isNull() | (F.col("__n") > 1)
        totals = totals.crossJoin(per_key.agg(F.sum(F.when(broken, F.col("__n"))).alias("__pk")))
        entries.append(("primary_key", k, F.col("__pk")))
    if entries:
        arr = F.array(
            *[
                F.struct(F.lit(r).alias("rule"), F.lit(c).alias("column_name"), F.coalesce(v, F.lit(0)).cast("long").alias("violations"))
                for r, c, v in entries
            ]
        )
        parts.append(totals.select(F.inline(arr)))
    for cols in contract.unique:
        complete = F.lit(True)
        for c in cols:
            complete = complete & F.col(c).isNotNull()
        per_val = df.where(complete).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_val.agg(
                F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("violations")
            ).select(F.lit("unique").alias("rule"), F.lit(",".join(cols)).alias("column_name"), "violations")
        )
    if not parts:
        return spark.createDataFrame([], "table_name string, rule string, column_name string, violations bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(contract.table).alias("table_name"), "rule", "column_name", "violations")


@dataclass(frozen=True)
class KeyedView:
    """A table that is a row-for-row view of a shared frame, for :func:`check_contracts_by_key`.

    ``rows`` selects the frame rows that belong to the table (all when None); ``columns`` maps a
    table column to its expression over the frame (same-named frame column when absent).
    """

    contract: Contract
    rows: Column | None = None
    columns: Mapping[str, Column] = field(default_factory=dict)

    def column(self, name: str) -> Column:
        return self.columns.get(name, F.col(name))


def check_contracts_by_key(frame: DataFrame, views: Sequence[KeyedView]) -> DataFrame:
    """:func:`check_contract` for several tables sharing one primary key column, read together.

    The tables must be row-for-row views of ``frame`` whose key is the same frame column. One pass
    counts the row rules of every table, and one grouped count by the key gives each table's number of
    rows per key. So the key is shuffled once, not once per table, and without the counts of the rules.
    Output rows equal the union of each table's own report.
    """
    key = views[0].contract.primary_key
    if key is None or any(v.contract.primary_key != key or v.contract.unique for v in views):
        raise ValueError("views must share one primary key and declare no unique rule")
    rule_counts, key_counts, repeated, entries = [], [], [], []
    for i, v in enumerate(views):
        member = F.lit(True) if v.rows is None else F.coalesce(v.rows, F.lit(False))
        n = f"__n{i}"
        key_counts.append(F.count_if(member).alias(n))
        for j, (rule, col) in enumerate(r for r in v.contract.rules() if r[0] != "primary_key"):
            name = f"__v{i}_{j}"
            rule_counts.append(F.count_if(member & _row_rule(v.contract, rule, col, v.column(col))).alias(name))
            entries.append((v.contract.table, rule, col, name))
        broken = (F.col(n) > 0) & (F.col(key).isNull() | (F.col(n) > 1))
        repeated.append(F.sum(F.when(broken, F.col(n))).alias(f"__pk{i}"))
        entries.append((v.contract.table, "primary_key", key, f"__pk{i}"))
    per_key = frame.groupBy(F.col(key).alias(key)).agg(*key_counts)
    summed = frame.agg(F.count(F.lit(1)).alias("__rows"), *rule_counts).crossJoin(per_key.agg(*repeated))
    arr = F.array(
        *[
            F.struct(
                F.lit(t).alias("table_name"),
                F.lit(r).alias("rule"),
                F.lit(c).alias("column_name"),
                F.coalesce(F.col(name), F.lit(0)).cast("long").alias("violations"),
            )
            for t, r, c, name in entries
        ]
    )
    return summed.select(F.inline(arr))


def build_dimension(df: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    """Distinct values of ``cols`` (NULL included) numbered 1..n in ascending binary order, NULL first."""
    distinct = df.select(*cols).distinct()
    return dense_ids(distinct, [Key(c) for c in cols], key)


def extend_dimension(known: DataFrame | None, rows: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    """``known`` with the values of ``rows`` it lacks; these get the next free numbers, in ascending binary order.

    The result is stored, or ``known`` itself if it lacks nothing. Rows with a NULL value get a number each
    time, so they have to be left out before.
    """
    values = rows.select(*cols).distinct()
    if known is None:
        return materialize(build_dimension(values, cols, key))
    new = materialize(values.join(known, list(cols), "left_anti"))
    if new.isEmpty():
        return known
    used = known.agg(F.max(key)).first()[0] or 0
    return materialize(known.select(key, *cols).unionByName(build_dimension(new, cols, key).withColumn(key, F.col(key) + used)))


def build_department_dimension(accepted: DataFrame) -> DataFrame:
    return build_dimension(accepted, ["department"], "department_id")


def build_location_dimension(accepted: DataFrame) -> DataFrame:
    return build_dimension(accepted, ["country", "city"], "location_id")


def build_entity_dimension(accepted: DataFrame, cols: Sequence[str] = EMPLOYEE_DIM_COLUMNS) -> DataFrame:
    """One row per accepted row; repeats are kept for the key check to report."""
    return accepted.select(*cols)


def attach_dimension_ids(accepted: DataFrame, department: DataFrame, location: DataFrame) -> DataFrame:
    """Accepted rows with their department and location ids and ``hire_year``.

    Ids are NULL where the department, or the country or city, is. The dimensions hold one row per
    distinct value and should be stored tables, so that Spark knows which of them it can broadcast.
    """
    placed = accepted.join(department, "department", "left").join(location, ["country", "city"], "left")
    return placed.withColumn("hire_year", F.col("year"))


def in_star() -> Column:
    """True for rows with both ids, which are those of the fact."""
    return F.col("department_id").isNotNull() & F.col("location_id").isNotNull()


STAR_COLUMNS = [
    "employee_id",
    "full_name",
    "age",
    "job_title",
    "job_level",
    "hire_date",
    "status",
    "department_id",
    "department",
    "location_id",
    "country",
    "city",
    "salary",
    "performance_rating",
    "experience_years",
    "work_mode",
    "hire_year",
]


def contract_holds(report: DataFrame) -> bool:
    """True when a contract report has no violation (one small aggregate)."""
    row = report.agg(F.coalesce(F.sum("violations"), F.lit(0)).alias("v")).first()
    return row is None or row["v"] == 0
