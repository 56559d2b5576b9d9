"""Mixing the sources of a corpus to target weights.

Every source gets a target in words. Its documents first get as many whole copies as the target
holds for certain; the part of a copy that is left is drawn by Pareto order sampling: documents are
ranked by their random odds divided by their inclusion odds, and taken in that order until the
words are used up. The draw comes down to one cut per source, so no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stewardry.llm.rows import column, pack, unpack
from stewardry.sources.publish import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Steps into which the ranks of a source are counted before the one step that holds the cut is sorted.
STEPS = 1 << 16


def length_preference(text_col: str = "text") -> Column:
    """Square root of a text's length: whole articles are taken before fragments, and short texts keep a chance."""
    return F.sqrt(F.length(column(text_col)))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_copies: int) -> DataFrame:
    """Add the target to each row of (source, source_size): shares of the total by weight, within ``max_copies`` times the size.

    Weights go to sources in code point order, repeating, null last. What a full source can't take
    is shared among the others by weight. This sorts the table of sources, one row each, in one task.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    most = F.col("source_size") * F.lit(float(max_copies))
    by_fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    later = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # The level at which all sources together take the total is the highest that any split into full and open ones gives.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    return (
        sizes.withColumns({"weight": weight, "most": most})
        .withColumn("level", level)
        .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(everything)))
        .drop("weight", "most", "level")
    )


def _rank(doc_id: Column, chance: Column, seed: int) -> Column:
    """Pareto rank in [0, 1]: random odds over inclusion odds, turned back into a share."""
    uniform = (F.xxhash64(F.lit(seed), doc_id).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / F.lit(float(1 << 52))
    chance = F.least(F.greatest(chance, F.lit(1e-12)), F.lit(1 - 1e-12))
    odds = uniform / (1 - uniform) * (1 - chance) / chance
    return odds / (1 + odds)


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (1, 2, 3),
    max_copies: int = 3,
    preference_col: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Decide how many copies of each document a mix of all sources takes.

    Adds ``size`` (words), ``source_size``, ``target`` (words of the document's source in the mix)
    and ``copies`` (0 to ``max_copies``); input columns of those names are replaced. The words taken
    from a source differ from its target by half a document at most: the one at the cut. Documents
    with a higher ``preference_col`` (1 if null or not given) are likelier to get the last, partial
    copy: their chances are in proportion to it, up to certainty. The same ids and seed always give
    the same mix.

    A null or empty text has size 0. A null source is a source of its own. Rows that repeat an id
    draw the same random number and follow each other in the ranking.
    """
    preference = F.coalesce(column(preference_col).cast("double"), F.lit(1.0)) if preference_col else F.lit(1.0)
    size = F.coalesce(F.regexp_count(column(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    light = materialize(
        docs.select(column(id_col).alias("id"), column(source_col).alias("source"), size.alias("size"), preference.alias("preference"))
    )
    sizes = light.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("preference")).alias("preferred"))
    targets = source_targets(sizes, weights, max_copies)
    times = F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0))
    targets = materialize(
        targets.withColumn("whole", F.floor(times + 1e-12).cast("int"))
        .withColumn("rest", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
        .withColumn("part", F.coalesce(F.try_divide("rest", "preferred"), F.lit(0.0)))
        .drop("preferred")
    )

    def with_targets(frame: DataFrame) -> DataFrame:
        own = targets.withColumnRenamed("source", "its_source")
        joined = frame.join(own, F.col("source").eqNullSafe(F.col("its_source"))).drop("its_source")
        return joined.withColumn("rank", _rank(F.col("id"), F.col("preference") * F.col("part"), seed))

    step = F.least(F.floor(F.col("rank") * STEPS), F.lit(STEPS - 1))
    drawn = with_targets(light).where("rest > 0 and size > 0").withColumn("step", step)
    counted = drawn.groupBy("source", "step", "rest").agg(F.sum("size").alias("words"))
    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("step"))
    edges = (
        counted.withColumn("before", so_far - F.col("words"))
        .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
        .select(F.col("source").alias("edge_source"), F.col("step").alias("edge_step"), "before")
    )
    at_edge = drawn.join(edges, F.col("source").eqNullSafe(F.col("edge_source")) & (F.col("step") == F.col("edge_step")))
    taken = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank", "id"))
    cut = F.struct(F.col("rank").alias("rank"), F.col("id").alias("id"))
    start = F.struct((F.col("step") / F.lit(float(STEPS))).alias("rank"), F.lit(None).cast(light.schema["id"].dataType).alias("id"))
    cuts = materialize(
        at_edge.withColumn("taken", taken)
        .groupBy("source")
        .agg(
            F.min_by(cut, F.abs(F.col("taken") - F.col("rest"))).alias("cut"),
            F.min(F.abs(F.col("taken") - F.col("rest"))).alias("off"),
            F.first(start).alias("start"),
            F.first(F.col("rest") - F.col("before")).alias("off_at_start"),
        )
        .select(F.col("source").alias("cut_source"), F.when(F.col("off") <= F.col("off_at_start"), F.col("cut")).otherwise(F.col("start")).alias("cut"))
    )
    packed = pack(docs, id=column(id_col), source=column(source_col), size=size, preference=preference)
    mixed = with_targets(packed).join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left")
    drawn_too = F.coalesce((F.col("size") > 0) & (F.struct("rank", "id") <= F.col("cut")), F.lit(False))
    copies = F.least(F.col("whole") + drawn_too.cast("int"), F.lit(max_copies))
    return unpack(
        mixed, docs.columns, {}, size=F.col("size"), source_size=F.col("source_size"), target=F.col("target"), copies=copies
    )
