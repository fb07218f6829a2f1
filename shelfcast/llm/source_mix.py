"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a budget of words.  Whole passes over the source come first;
what is left of the budget takes documents in the order of exponential keys
divided by their quality weight (Efraimidis and Spirakis), so better documents
tend to come earlier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.common import read_table, words

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
#: Words in the mix for each word of the input.
TOTAL_SHARE = 1.5
#: The most passes over a source.
MOST_PASSES = 2.0
#: Ranges of the sampling key that are summed before rows are put in order.
KEY_RANGES = 4096


def quality_weight(text: Column) -> Column:
    """Share of a text that isn't symbols, upper-case letters or digits; between 0.05 and 1, 1 for an empty text."""
    text = F.coalesce(text, F.lit(""))
    plain = F.length(F.regexp_replace(text, r"[#*$%&|<>!{}=_\p{Lu}\d]+", ""))
    return F.greatest(F.lit(0.05), F.coalesce(F.try_divide(plain.cast("double"), F.length(text)), F.lit(1.0)))


def source_targets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, total_share: float = TOTAL_SHARE,
                   most_passes: float = MOST_PASSES) -> DataFrame:
    """Words to take from each source, given rows of source and source_size.

    Sources share ``total_share`` of all words by weight; the weights go round
    over the sources in code point order, null last.  No target exceeds
    ``most_passes`` times its source: the excess is shared out again by weight.
    Sources fill up in the order of capacity by weight, so one running sum finds
    the common level.  The windows run over one row per source.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    capacity = most_passes * F.col("source_size")
    ranked = sizes.withColumn("weight", weight).withColumn("level", capacity / F.col("weight"))
    fill = Window.orderBy("level", F.col("source").isNull(), F.col("source").cast("binary"))
    everything = Window.partitionBy()
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    left = total_share * F.sum("source_size").over(everything) - F.coalesce(F.sum(capacity).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    # Once a source isn't filled, none after it is: the level reached there holds for them all.
    reached = (ranked.withColumn("common", F.greatest(F.lit(0.0), left) / open_weight)
               .withColumn("common", F.first(F.when(F.col("common") < F.col("level"), F.col("common")), ignorenulls=True).over(
                   fill.rowsBetween(Window.unboundedPreceding, 0))))
    return reached.select("source", "source_size", F.coalesce(F.col("common") * F.col("weight"), capacity).alias("target"))


def mix_sources(docs: DataFrame, size: Column, quality: Column, weights: Sequence[float] = SOURCE_WEIGHTS,
                total_share: float = TOTAL_SHARE, most_passes: float = MOST_PASSES, seed: int = 17) -> DataFrame:
    """Decide how many words the mix takes of every document.

    ``docs`` needs doc_id, text and source.  Returns per input row doc_id,
    text_key (hash of the text), source, size, source_size, target and taken.
    The last document of a source's budget is cut to the words that are left, so
    a source misses its target by less than a word.  Empty documents take
    nothing.  Keys are hashes of id and text, so reruns agree; repeated rows
    share a key and are told apart by a number that only decides which of the
    equal rows comes first.  Rows are ordered within ranges of the key after the
    sizes of the ranges are summed, so no task holds a whole source.
    """
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_key"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = (docs.select(F.col("doc_id"), F.xxhash64("text").alias("text_key"), F.col("source"),
                        size.cast("long").alias("size"), quality.cast("double").alias("quality"))
            .withColumn("key", -F.log(uniform) / F.col("quality"))
            .withColumn("range", F.floor(KEY_RANGES * (1 - F.exp(-F.col("key")))).cast("int"))
            .drop("quality"))
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    of_source = Window.partitionBy("source").orderBy("range")
    offsets = ranges.withColumn("before", F.coalesce(
        F.sum("range_size").over(of_source.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")),
                             weights, total_share, most_passes)
    budgets = (offsets.alias("o").join(targets.alias("t"), F.col("o.source").eqNullSafe(F.col("t.source")))
               .select(F.col("o.source").alias("of"), F.col("range").alias("in"), "before", "source_size", "target"))
    placed = rows.join(budgets, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in")))
    within = (Window.partitionBy("source", "range").orderBy("key", "doc_id", "text_key")
              .rowsBetween(Window.unboundedPreceding, -1))
    passes = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0))
    left = F.floor(F.col("target") - passes * F.col("source_size"))
    start = F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    part = F.greatest(F.lit(0), F.least(F.col("size"), left - start))
    return placed.select("doc_id", "text_key", "source", "size", "source_size", "target",
                         (passes * F.col("size") + part).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of which the mix takes words, all columns, with ``taken``: the words, repeats counted.

    Fully equal rows share what the mix takes of them in equal parts.
    """
    mix = mix_sources(docs, F.size(words(F.col("text"))), quality_weight(F.col("text")))
    taken = mix.groupBy("doc_id", "text_key").agg(F.floor(F.avg("taken")).alias("taken")).where("taken > 0")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.struct(*(c for c in docs.columns if c != "taken")).alias("row"))
    joined = rows.alias("docs").join(taken.alias("mix"), F.col("docs.doc_id").eqNullSafe(F.col("mix.doc_id"))
                                     & (F.col("docs.text_key") == F.col("mix.text_key")))
    return joined.select("docs.row.*", "mix.taken")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the training mix takes of every document."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, F.size(words(F.col("text"))), quality_weight(F.col("text"))).select(
        "doc_id", "size", "source_size", "target", "taken", "source")
