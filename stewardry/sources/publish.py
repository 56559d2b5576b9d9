"""Publishing sets of tables so readers see one complete run or the previous one.

Parquet has no multi-table commit, so a run writes every table of a set under its own run
folder and then commits by writing one small record listing the tables and their row counts.
Spark's job commit makes that record appear whole or not at all. Readers resolve the newest
committed run, so a run that stopped half way is never read, and a rerun simply commits a
newer run. Nothing is ever overwritten in place, which also lets a job read the tables it
replaces. Old runs stay until an operator's retention job removes them.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTPUT_CONF = "spark.stewardry.outputDir"

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
        T.StructField("written", T.BooleanType(), False),
    ]
)


def output_root(spark: SparkSession, root: str | None = None) -> str:
    """Where published sets live: the argument, the session setting, or the SQL warehouse."""
    if root:
        return root.rstrip("/")
    value = spark.conf.get(OUTPUT_CONF, None)
    if value:
        return value.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/stewardry"


def state_of(set_name: str, source: str) -> str:
    """Name of the set that keeps what was merged from one source folder, so that sources don't mix."""
    return f"{set_name}-{hashlib.sha1(source.rstrip('/').encode()).hexdigest()[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder; set under the output root only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{output_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the reliable checkpoint folder and read it back.

    Used where one intermediate feeds several outputs: a lost executor then recomputes from
    the written copy rather than from the raw input. The copy is Parquet, so later reads of it
    still prune columns and push filters down.
    """
    spark = df.sparkSession
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/stewardry-{new_run_id()}"
    df.write.parquet(folder)
    return spark.read.parquet(folder)


def new_run_id() -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def _set_dir(spark: SparkSession, set_name: str, root: str | None) -> str:
    return f"{output_root(spark, root)}/{set_name}"


def publish_set(
    spark: SparkSession,
    set_name: str,
    tables: Mapping[str, DataFrame | None],
    root: str | None = None,
    max_parallel: int = 4,
) -> str:
    """Write every table of ``tables`` for a fresh run, then commit them as one set.

    A value of ``None`` records the table as not written, with row count 0. Returns the run id.
    The tables are independent, so up to ``max_parallel`` of them are written at once (Spark
    schedules concurrent jobs from several threads); small tables then use slots a large one
    leaves idle instead of waiting for it. The commit record is written only after every table
    succeeded, so a failure in any write leaves the run uncommitted.
    """
    run_id = new_run_id()
    base = _set_dir(spark, set_name, root)

    def write(item: tuple[str, DataFrame | None]) -> tuple[str, int, bool]:
        name, df = item
        if df is None:
            return name, 0, False
        path = f"{base}/runs/{run_id}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return name, spark.read.parquet(path).count(), True

    items = list(tables.items())
    if len(items) > 1 and max_parallel > 1:
        with ThreadPoolExecutor(max_workers=min(max_parallel, len(items))) as pool:
            counts = list(pool.map(write, items))
    else:
        counts = [write(item) for item in items]
    record = spark.createDataFrame(counts, _COMMIT_SCHEMA).coalesce(1)
    record.write.mode("errorifexists").parquet(f"{base}/commits/run_id={run_id}")
    return run_id


def is_missing(error: AnalysisException) -> bool:
    """True if a read failed because the folder doesn't exist or holds no data file yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def latest_run(spark: SparkSession, set_name: str, root: str | None = None) -> str | None:
    """Id of the newest committed run of a set, or None if nothing was published."""
    try:
        commits = spark.read.parquet(f"{_set_dir(spark, set_name, root)}/commits")
    except AnalysisException as error:
        if is_missing(error):
            return None
        raise
    row = commits.agg(F.max("run_id").alias("run_id")).first()
    return None if row is None else row["run_id"]


def run_manifest(spark: SparkSession, set_name: str, run_id: str, root: str | None = None) -> DataFrame:
    """Table names and row counts recorded by a committed run."""
    path = f"{_set_dir(spark, set_name, root)}/commits/run_id={run_id}"
    return spark.read.schema(_COMMIT_SCHEMA).parquet(path)


class PinnedSet:
    """A reader of one committed run of a set: all its tables belong together, whatever is published later."""

    def __init__(self, spark: SparkSession, set_name: str, root: str | None = None, run_id: str | None = None):
        self.run_id = run_id or latest_run(spark, set_name, root)
        if self.run_id is None:
            raise LookupError(f"nothing is published as {set_name!r}")
        self.spark, self.set_name, self.root = spark, set_name, root

    def table(self, name: str) -> DataFrame:
        found = read_published(self.spark, self.set_name, name, self.root, self.run_id)
        if found is None:
            raise LookupError(f"run {self.run_id} of {self.set_name!r} holds no table {name!r}")
        return found


def read_published(
    spark: SparkSession, set_name: str, table: str, root: str | None = None, run_id: str | None = None
) -> DataFrame | None:
    """A table of the newest committed run (or of ``run_id``); None if it was not written."""
    run_id = run_id or latest_run(spark, set_name, root)
    if run_id is None:
        return None
    written = run_manifest(spark, set_name, run_id, root).where(
        (F.col("table_name") == table) & F.col("written")
    )
    if written.isEmpty():
        return None
    return spark.read.parquet(f"{_set_dir(spark, set_name, root)}/runs/{run_id}/{table}")
