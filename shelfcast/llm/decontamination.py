"""Benchmark decontamination with spaced seeds.

A spaced seed hashes some positions of a word window and ignores the others,
so a passage is still found after single words were replaced.  Seeds of the
benchmark are joined to those of the documents; around every hit the words of
both are compared.  Items too short for a seed are hashed whole.  All steps are
column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import join_by_text, read_table, words

#: Positions that count are 1.  In 13 words, one of the three seeds hits after any two replacements.
SEEDS = ("11100101001", "10010001111", "10011110001")
SPAN = 11
WINDOW = 13
#: Words of a window that must be equal.
LEAST_EQUAL = 11
#: Items with fewer words say too little to be looked for inside texts.
LEAST_WORDS = 5
#: Benchmark seeds that are sent to every task at a time, 24 bytes each.  More of them take more passes.
SEEDS_AT_A_TIME = 1_000_000
#: Windows that are cut out of a text together, so that no row holds a whole text.
PIECE = 200


def _word_hashes(text: Column) -> Column:
    return F.transform(words(F.lower(text)), lambda w: F.xxhash64(w))


def _seeds(hashes: str, at: Column) -> Column:
    """The seeds' hashes of the words from position ``at``."""
    return F.array(*(F.xxhash64(F.lit(s), *(F.get(hashes, at + i) for i, c in enumerate(seed) if c == "1"))
                     for s, seed in enumerate(SEEDS)))


def _equal_words() -> Column:
    """Most equal words in a window that holds the hit: the windows start up to two words before it."""
    room = WINDOW - SPAN
    equal = [F.coalesce((F.get("around", F.lit(room + i)) == F.get("item", F.col("item_at") + i)).cast("int"), F.lit(0))
             for i in range(-room, WINDOW)]
    return F.greatest(*(sum(equal[i + 1:i + WINDOW], equal[i]) for i in range(room + 1)))


def _hits(windows: DataFrame, seeds: DataFrame) -> DataFrame:
    """Windows and seeds with equal hashes, found in as many passes as the seeds need."""
    passes = -(-seeds.count() // SEEDS_AT_A_TIME)
    parts = [windows.join(F.broadcast(seeds.where(F.pmod("seed", F.lit(passes)) == i)), "seed") for i in range(max(passes, 1))]
    return reduce(DataFrame.unionAll, parts)


def _long_overlaps(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Overlaps of at least ``LEAST_EQUAL`` words in a window with items of at least one window."""
    items = items.where(F.size("item") >= WINDOW)
    seeds = (items.select("item_key", "item", F.explode(F.sequence(F.lit(0), F.size("item") - SPAN)).alias("item_at"))
             .select("item_key", "item_at", F.explode(_seeds("item", F.col("item_at"))).alias("seed")).distinct())
    room = WINDOW - SPAN
    padded = texts.select("doc_id", "text_key", F.size("hashes").alias("n"),
                          F.concat(F.array_repeat(F.lit(0).cast("bigint"), room), "hashes").alias("padded"))
    starts = F.when(F.col("n") >= SPAN, F.sequence(F.lit(0), F.col("n") - SPAN, F.lit(PIECE)))
    pieces = padded.select("doc_id", "text_key", "n", F.explode(F.transform(starts, lambda s: F.struct(
        s.alias("start"), F.slice("padded", s + 1, PIECE + room + WINDOW).alias("piece")))).alias("part")).select(
            "doc_id", "text_key", "part.*", F.least(F.lit(PIECE - 1), F.col("n") - SPAN - F.col("part.start")).alias("last"))
    windows = (pieces.select("*", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("at"))
               .select("*", F.explode(_seeds("piece", F.col("at") + room)).alias("seed")))
    hits = _hits(windows, seeds).select("doc_id", "text_key", "item_key", "item_at", (F.col("start") + F.col("at") - F.col("item_at")).alias("shift"),
                                        F.slice("piece", F.col("at") + 1, room + WINDOW).alias("around"))
    checked = hits.join(items, "item_key").select("doc_id", "text_key", "item_id", "shift", _equal_words().alias("equal_words"))
    return (checked.groupBy("doc_id", "text_key", "item_id", "shift").agg(F.max("equal_words").alias("equal_words"))
            .where(F.col("equal_words") >= LEAST_EQUAL))


def _short_overlaps(texts: DataFrame, items: DataFrame, size: int) -> DataFrame:
    """Places that hold items of ``size`` words word for word; of the shortest, only texts that are nothing else."""
    items = items.where(F.size("item") == size)
    n = F.size("hashes")
    starts = F.when(n >= size if size >= LEAST_WORDS else n == size, F.sequence(F.lit(0), n - size))
    windows = texts.select("doc_id", "text_key", F.posexplode(
        F.transform(starts, lambda s: F.xxhash64(F.slice("hashes", s + 1, size)))).alias("shift", "seed"))
    hits = _hits(windows, items.select("item_key", F.col("item_key").alias("seed")).distinct())
    return hits.join(items, "item_key").select("doc_id", "text_key", "item_id", "shift", F.lit(size).alias("equal_words"))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold passages of benchmark items, word for word or with some words replaced.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text.  Case is
    ignored and words are compared by 64-bit hash.  An overlap counts if 11 of
    13 consecutive words are equal.  Items with fewer than 13 words must occur word
    for word; of those with fewer than 5, only texts count that are nothing else.
    Null and empty texts match nothing, and texts of any length are searched whole.
    Returns a row for each document and item: doc_id, text_key (hash of the text),
    item_id, equal_words (in the best window) and overlaps (places of the item in
    the document).
    """
    items = benchmark.select("item_id", _word_hashes(F.col("text")).alias("item")).withColumn("item_key", F.xxhash64("item"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), _word_hashes(F.col("text")).alias("hashes"))
    short = items.select(F.size("item").alias("size")).where(F.col("size").between(1, WINDOW - 1)).distinct().collect()
    found = reduce(DataFrame.unionAll, [_short_overlaps(texts, items, r["size"]) for r in short], _long_overlaps(texts, items))
    return found.groupBy("doc_id", "text_key", "item_id").agg(F.max("equal_words").alias("equal_words"), F.count("*").alias("overlaps"))


def without_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; all columns stay."""
    return join_by_text(docs, benchmark_overlaps(docs, benchmark).select("doc_id", "text_key").distinct(), "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that overlap with the benchmark, with the items they hold."""
    return benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
