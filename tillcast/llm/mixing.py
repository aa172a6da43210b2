"""Mix sources to target weights by Pareto order sampling.

Each source gets a share of the wanted total by weight, at most ``cap`` times
its own size; what a capped source can't use is shared among the others.
A document is then expected ``target / source size`` times in the mix (times
its preference, if given). The whole part of that number is taken for certain.
The rest is an inclusion chance, and documents are ranked by

    odds of a random number / odds of the inclusion chance

and taken in that order until the source's target is met, so the sample's size
is fixed while documents keep their unequal chances.

The random number is a hash of the row, so reruns agree. No source is sorted
or gathered as a whole: ranks are counted in about ``sqrt(rows)`` bins per
source, and only the bin that holds the cut is ranked row by row. What the
documents are compared with is one small row per source.

Cases: a null size or empty text has size 0 and is kept once per certain copy;
a null source is a source of its own; a source without a weight, or of size 0,
gets nothing; equal rows fall on the same side of the cut together; an empty
table gives an empty mix. Rows travel as a struct, so their columns may have any name.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.llm.common import read_documents, settled
from tillcast.operators.sizing import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"
CAP = 3.0


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: DataFrame, cap: float = CAP, total: float | None = None) -> DataFrame:
    """Targets per source: ``sizes`` (source, source_size) and ``weights`` (source, weight) in, plus target.

    Sources are ranked by how soon they reach their cap; the first level at
    which no further source is capped is the common size per unit of weight.
    Both tables hold one row per source.
    """
    w = weights.select(F.col("source").alias("w_source"), F.col("weight").cast("double").alias("weight"))
    all_rows = Window.partitionBy(F.lit(0))
    filled = (sizes.join(w, F.col("source").eqNullSafe(F.col("w_source")), "left").drop("w_source")
              .withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)))
              .withColumn("limit", F.when(F.col("weight") > 0, cap * F.col("source_size")).otherwise(0.0))
              .withColumn("full_at", F.when(F.col("weight") > 0, F.col("limit") / F.col("weight")).otherwise(0.0)))
    by_level = all_rows.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    wanted = F.sum("source_size").over(all_rows) if total is None else F.lit(float(total))
    level = F.when(F.sum("weight").over(after) > 0,
                   (wanted - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after))
    ranked = (filled.withColumn("level", level).withColumn("rank", F.row_number().over(by_level)))
    first = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("rank", "level"))).over(all_rows)["level"]
    return ranked.select("source", "source_size", "rows",
                         F.least("limit", F.coalesce(first * F.col("weight"), F.col("limit"))).alias("target"))


def _rank(chance: Column, draw: Column) -> Column:
    """Pareto rank squeezed into (0, 1): q / (1 + q), where q = odds(draw) / odds(chance)."""
    mine, theirs = draw * (1 - chance), (1 - draw) * chance
    return mine / (mine + theirs)


def copies_taken(docs: DataFrame, weights: DataFrame, size: Column, source: Column, key: Column, cap: float = CAP,
                 total: float | None = None, preference: Column | None = None, seed: int = 7) -> DataFrame:
    """Every row of ``docs`` as a struct ``doc``, with size, source_size, target and copies.

    ``copies`` is how often the mix takes the row. ``key`` tells documents
    apart for the random draw. ``preference`` is a positive factor on a
    document's chance within its source.
    """
    draw = (F.xxhash64(F.lit(seed), key, source, size).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    liked = F.coalesce(preference, F.lit(1.0)).cast("double") if preference is not None else F.lit(1.0)
    columns = [source.alias("source"), size.alias("size"), draw.alias("draw"), liked.alias("liked")]
    rows = settled(docs.select(*columns))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"),
                                       F.sum(F.col("size") * F.col("liked")).alias("liked_size"))
    targets = source_targets(sizes.drop("liked_size"), weights, cap, total)
    rates = settled(targets.join(sizes.select(F.col("source").alias("s"), "liked_size"),
                                 F.col("source").eqNullSafe(F.col("s"))).drop("s")
                    .withColumn("rate", F.when(F.col("liked_size") > 0, F.col("target") / F.col("liked_size"))
                                .otherwise(0.0)))
    most = rates.agg(F.max("rows")).first()[0] or 1
    bins = 1 << max(4, math.ceil(math.log2(most) / 2))

    def ranked(df: DataFrame, per_source: DataFrame) -> DataFrame:
        expected = F.least(F.col("rate") * F.col("liked"), F.lit(float(cap)))
        return (df.join(broadcast_if_small(per_source), F.col("source").eqNullSafe(F.col("r_source")))
                .withColumn("whole", F.floor(expected)).withColumn("chance", expected - F.col("whole"))
                .withColumn("q", F.when(F.col("chance") > 0, _rank(F.col("chance"), F.col("draw"))))
                .withColumn("bin", F.floor(F.col("q") * bins)))

    placed = ranked(rows, rates.select(F.col("source").alias("r_source"), "rate", "target"))
    certain = placed.groupBy("r_source").agg((F.max("target") - F.sum(F.col("whole") * F.col("size"))).alias("open"))
    order = Window.partitionBy("r_source").orderBy("bin")
    counted = (placed.where("q IS NOT NULL").groupBy("r_source", "bin").agg(F.sum("size").alias("bin_size"))
               .withColumn("through", F.sum("bin_size").over(order)))
    open_ = certain.select(F.col("r_source").alias("o_source"), "open")
    cut_bin = (counted.join(open_, F.col("r_source").eqNullSafe(F.col("o_source")))
               .where(F.col("through") >= F.col("open")).groupBy("r_source")
               .agg(F.min(F.struct("bin", (F.col("open") - F.col("through") + F.col("bin_size")).alias("left")))
                    .alias("at")).select(F.col("r_source").alias("c_source"), "at.*"))
    cut_bin = settled(cut_bin.withColumnRenamed("bin", "cut_bin"))
    inside = (placed.join(broadcast_if_small(cut_bin), F.col("r_source").eqNullSafe(F.col("c_source"))
                          & (F.col("bin") == F.col("cut_bin")))
              .groupBy("c_source", "q", "left").agg(F.sum("size").alias("q_size")))
    by_rank = Window.partitionBy("c_source").orderBy("q")
    cut = (inside.withColumn("half_way", F.sum("q_size").over(by_rank) - F.col("q_size") / 2)
           .where(F.col("half_way") <= F.col("left")).groupBy("c_source").agg(F.max("q").alias("cut")))
    cuts = cut_bin.join(cut.withColumnRenamed("c_source", "x_source"),
                        F.col("c_source").eqNullSafe(F.col("x_source")), "left")
    per_source = settled(
        rates.join(cuts, F.col("source").eqNullSafe(F.col("c_source")), "left")
        .select(F.col("source").alias("r_source"), "rate", "source_size", "target",
                F.coalesce("cut_bin", F.lit(bins + 1)).alias("cut_bin"), F.coalesce("cut", F.lit(-1.0)).alias("cut")))
    extra = ((F.col("bin") < F.col("cut_bin")) | ((F.col("bin") == F.col("cut_bin")) & (F.col("q") <= F.col("cut"))))
    packed = docs.select(F.struct("*").alias("doc"), *columns)
    taken = ranked(packed, per_source).withColumn("copies", F.col("whole") + F.coalesce(extra, F.lit(False)).cast("long"))
    return taken.select("doc", "size", "source_size", "target", "copies")


def cycling_weights(docs: DataFrame, pattern: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Weights for the sources in code point order, null last, repeating ``pattern``."""
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(order) - 1) % len(pattern)
    return docs.select("source").distinct().select(
        "source", F.element_at(F.array(*map(F.lit, pattern)), place.cast("int") + 1).alias("weight"))


def _mixed(docs: DataFrame) -> DataFrame:
    return copies_taken(docs, cycling_weights(docs), word_count(F.col("text")), F.col("source"), F.col("doc_id"))


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, repeats counted."""
    docs = read_documents(spark, sf_dir).select("doc_id", "source", "text")
    return _mixed(docs).select("doc.doc_id", "size", "source_size", "target",
                               (F.col("copies") * F.col("size")).alias("taken"))


def mixed_corpus(docs: DataFrame) -> DataFrame:
    """The documents of the mix with their own columns, one row for each time they are taken."""
    often = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return _mixed(docs).select("doc", often.alias("time")).select("doc.*")
