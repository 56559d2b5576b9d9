"""Jobs that run the corpus operators over the stored tables and report their result per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stewardry.llm.chat import format_chats, read_back, text_part
from stewardry.llm.decontaminate import find_benchmark
from stewardry.llm.line_dedup import drop_shared_lines
from stewardry.llm.mixing import length_preference, mix_sources
from stewardry.llm.near_duplicates import group_near_duplicates
from stewardry.llm.neighbours import find_neighbours
from stewardry.llm.packing import pack_documents
from stewardry.llm.passages import drop_repeated_passages
from stewardry.llm.quality import classify_quality
from stewardry.llm.repair import repair_conversations
from stewardry.llm.secrets import KINDS, find_secrets
from stewardry.llm.token_counts import count_section_tokens
from stewardry.llm.whitening import whiten


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _digest(text: str) -> Column:
    return F.sha2(F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8"), 256)


def shared_line_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its lines, those dropped as boilerplate of three documents or more, and a digest of the rest."""
    docs = drop_shared_lines(_table(spark, base_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", _digest("text").alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the words it shares with benchmark items, and which items those are."""
    docs = find_benchmark(_table(spark, base_dir, "documents").select("doc_id", "text"), _table(spark, base_dir, "benchmark"))
    items = F.sha2(F.encode(F.array_join("items", ","), "UTF-8"), 256)
    return docs.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), "contaminated")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the words that a mix of all sources, weighted 1, 2, 3 in turn, takes from it, longer ones first by odds."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text", "source", length_preference().alias("preference"))
    docs = mix_sources(docs, preference_col="preference")
    return docs.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its quality score, and whether its label was held out from training.

    If the labels to learn from are all alike, every document scores their share of good ones.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = _table(spark, base_dir, "labels").where(~held_out)
    scored = classify_quality(_table(spark, base_dir, "documents").select("doc_id", "text"), labels)
    score = F.coalesce("score", labels.agg(F.avg("quality")).scalar(), F.lit(0.5))
    return scored.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its distinct 4-word n-grams, and the group that links of 85 % similarity form."""
    groups = group_near_duplicates(_table(spark, base_dir, "documents"), width=4, percent=85)
    return groups.withColumnRenamed("id", "doc_id")


def chat_digests(messages: DataFrame) -> DataFrame:
    """Per conversation: digests of its turns and of the text that counts for the loss, read back from its formatted text."""
    chats = read_back(format_chats(messages, text_part(F.col("text"))))
    line = F.array_join(F.transform("read_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        "n_turns",
        F.sha2(F.encode(line, "UTF-8"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        _digest("learnt").alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def secret_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how many credentials of each pattern it holds, and where all findings are."""
    docs = find_secrets(_table(spark, base_dir, "documents").select("doc_id", "text"))
    fixed = F.filter("secrets", lambda s: s["kind"] != KINDS[3])

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return docs.select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(F.encode(listed(fixed), "UTF-8"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def line_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per line of each document: where it lies and how many of the document's tokens are its own."""
    return count_section_tokens(_table(spark, base_dir, "documents")).withColumnRenamed("id", "doc_id")


def repeated_passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, those in passages of 20 words that the corpus has earlier, and a digest of the rest."""
    docs = drop_repeated_passages(_table(spark, base_dir, "documents"))
    return docs.select(F.col("id").alias("doc_id"), "n_words", "n_removed", _digest("text").alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    vectors = _table(spark, base_dir, "embeddings")
    return find_neighbours(vectors, vectors.where("vec_id % 50 = 0")).withColumnRenamed("id", "vec_id")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per piece of a document: its place in the packed sequences, and a checksum of its token ids."""
    pieces = pack_documents(_table(spark, base_dir, "documents"))
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per embedding and component: its whitened coordinate, with the figures of the whole fit."""
    found = whiten(_table(spark, base_dir, "embeddings"))
    component = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "own")
    found = found.select("vec_id", "n", F.col("deviation").cast("bigint").alias("deviation"), "identity_error", component)
    columns = "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("own.whitened"), F.col("own.explained"), "identity_error"
    return found.select(*columns)


def repair_digests(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per id of ``conversations``: faults, the cheapest repair of its ``messages``, and a digest of the repaired turns."""
    found = repair_conversations(messages).withColumnRenamed("conv_id", "at")
    found = conversations.select("conv_id").distinct().join(found, F.col("conv_id") == F.col("at"), "left")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    counts = (F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    digest = F.sha2(F.encode(F.coalesce(lines, F.lit("")), "UTF-8"), 256)
    return found.select("conv_id", *counts, F.coalesce("edits", F.lit("")).alias("audit"), digest.alias("repaired_sha256"))
