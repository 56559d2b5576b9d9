"""Cleaning a text corpus for training: score, deduplicate, decontaminate and mix.

Each stage takes (spark, docs, sf_dir) and returns the rows it keeps with the columns of
``documents``; ``run`` stores each result before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.llm.decontaminate import find_benchmark
from stewardry.llm.line_dedup import drop_shared_lines
from stewardry.llm.mixing import length_preference, mix_sources
from stewardry.llm.near_duplicates import drop_near_duplicates
from stewardry.llm.quality import classify_quality
from stewardry.llm.rows import column
from stewardry.sources.publish import materialize


def _like(docs: DataFrame, result: DataFrame) -> DataFrame:
    return result.select(*(column(c) for c in docs.columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled ones among them.

    All documents stay if there is nothing to learn from: no labels, or only good or only bad ones.
    """
    scored = classify_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _like(docs, scored.where("predicted = 1 or predicted is null"))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each line that three or more of them share kept in the last one only."""
    return _like(docs, drop_shared_lines(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word n-grams overlap by 80 % or more."""
    return _like(docs, drop_near_duplicates(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    return _like(docs, find_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), remove="documents"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix: every document as often as its source's target takes it, longer ones with better odds."""
    mixed = mix_sources(docs.withColumn("length_preference", length_preference()), preference_col="length_preference")
    return _like(docs, mixed.select("*", F.explode(F.array_repeat(F.lit(True), F.col("copies")))))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_boilerplate_lines),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each stored before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
