"""Table sets are published whole: readers see the newest committed run only."""

from pyspark.sql import functions as F

from stewardry.sources.publish import latest_run, publish_set, read_published, run_manifest


def test_sets_commit_whole_and_reruns_replace(spark, out_dir):
    a = spark.range(5).withColumn("v", F.lit("first"))
    b = spark.range(3)
    run1 = publish_set(spark, "demo", {"a": a, "b": b}, out_dir)
    assert read_published(spark, "demo", "a", out_dir).count() == 5
    # A run that stops after writing a table but before committing is never read.
    spark.range(99).write.parquet(f"{out_dir}/demo/runs/99999999T000000000000-stopped/a")
    assert latest_run(spark, "demo", out_dir) == run1
    run2 = publish_set(spark, "demo", {"a": spark.range(2), "b": None}, out_dir)
    assert latest_run(spark, "demo", out_dir) == run2 != run1
    assert read_published(spark, "demo", "a", out_dir).count() == 2
    assert read_published(spark, "demo", "b", out_dir) is None
    manifest = {r["table_name"]: (r["row_count"], r["written"]) for r in run_manifest(spark, "demo", run2, out_dir).collect()}
    assert manifest == {"a": (2, True), "b": (0, False)}


def test_nothing_published_reads_as_none(spark, out_dir):
    assert latest_run(spark, "never", out_dir) is None
    assert read_published(spark, "never", "a", out_dir) is None
