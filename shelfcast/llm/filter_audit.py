"""How corpus filters overlap: what each removes in every order of application.

Five conditions are tested on every text.  All but one look at the text alone;
the last, "occurs already with a smaller doc_id", needs the whole corpus.  For
that, every task counts its texts' hashes in a counting Bloom filter, and the
filters are added up.  A text with a counter of one is certainly unique.  Only
the others are grouped by their full text.

What a document fails is a mask of five bits.  The number of documents with each
mask is all that is needed to follow any order of the filters.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import read_table, words
from shelfcast.llm.repeats import order_id

#: A: short. B: repetitive. C: shouting. D: markup or code. E: a copy of an earlier document.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")

#: Counters a text is counted in, and counters for each row of the corpus.
PROBES, COUNTERS_PER_ROW = 3, 16
#: Most counters: their result is sent to every executor as one bit each, 32 MB.  A fuller filter clears fewer texts but no wrong ones.
MOST_COUNTERS = 1 << 28
#: Counters that are added up and packed together.
CHUNK = 1 << 16


def failed_alone(text: Column) -> Column:
    """Mask of the conditions A to D, which depend on the text only."""
    found = words(text)
    n = F.size(found)
    conditions = [n < 100,
                  100 * F.size(F.array_distinct(found)) < 80 * n,
                  100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
                  text.rlike("[#$%&*|]")]
    return sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(conditions)), F.lit(0))


def _places(keys: np.ndarray, counters: int) -> np.ndarray:
    """The counters of each key, one row for each probe; ``counters`` is a power of two."""
    keys = keys.astype(np.uint64)
    step = (keys >> np.uint64(32)) | np.uint64(1)
    return np.stack([keys + np.uint64(i) * step for i in range(PROBES)]) & np.uint64(counters - 1)


def _counted(counters: int):
    """Counters above zero of the partition's keys, by chunk; counts stop at two."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, n = np.unique(_places(batch["key"].to_numpy(), counters), return_counts=True)
            chunks, starts = np.unique(places // np.uint64(CHUNK), return_index=True)
            within = (places % np.uint64(CHUNK)).astype("<u2")
            parts = list(zip(np.split(within, starts[1:]), np.split(n > 1, starts[1:])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(chunks.astype(np.int64)), pa.array([p.tobytes() for p, _ in parts], pa.binary()),
                 pa.array([p[twice].tobytes() for p, twice in parts], pa.binary())], ["chunk", "places", "again"])
    return rows


def _merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One bit for each counter of a chunk: whether it reached two.  Rows come sorted by chunk."""
    def packed(chunk: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([chunk]), pa.array([np.packbits(counts > 1).tobytes()])], ["chunk", "bits"])

    current, counts = None, np.zeros(CHUNK, np.uint8)
    for batch in batches:
        for chunk, places, again in zip(*(batch[c].to_pylist() for c in ("chunk", "places", "again"))):
            if chunk != current:
                if current is not None:
                    yield packed(current, counts)
                current, counts = chunk, np.zeros(CHUNK, np.uint8)
            for part in (places, again):
                at = np.frombuffer(part, "<u2")  # no counter occurs twice in a part
                counts[at] = np.minimum(counts[at] + 1, 2)
    if current is not None:
        yield packed(current, counts)


def possible_repeat(keys: DataFrame, rows: int, most_counters: int = MOST_COUNTERS):
    """A function of ``key`` columns: false only for keys that ``keys`` holds once."""
    counters = max(CHUNK, min(most_counters, 1 << (COUNTERS_PER_ROW * max(rows, 1) - 1).bit_length()))
    merged = (keys.select("key").mapInArrow(_counted(counters), "chunk long, places binary, again binary")
              .repartition("chunk").sortWithinPartitions("chunk").mapInArrow(_merged, "chunk long, bits binary"))
    reached = np.zeros((counters // CHUNK, CHUNK // 8), np.uint8)
    for row in merged.collect():
        reached[row["chunk"]] = np.frombuffer(row["bits"], np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(reached.ravel())

    @F.pandas_udf("boolean")
    def possible(key: pd.Series) -> pd.Series:
        places = _places(key.to_numpy(), counters)
        bits = shared.value[places >> np.uint64(3)] >> (7 - (places & np.uint64(7))).astype(np.uint8) & 1
        return pd.Series(bits.all(axis=0))
    return possible


def failure_masks(docs: DataFrame, most_counters: int = MOST_COUNTERS) -> DataFrame:
    """id, part (the language) and mask of every document."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(order_id(F.col("doc_id")).alias("id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
                        text.alias("text"), F.xxhash64(text).alias("key"))
    possible = possible_repeat(texts, docs.count(), most_counters)
    firsts = (texts.where(possible("key")).groupBy("text").agg(F.min("id").alias("id"))
              .groupBy("id").agg(F.collect_set(F.xxhash64("text")).alias("first_keys")))
    first = F.coalesce(F.array_contains("first_keys", F.col("key")), F.lit(False))
    return (texts.select("id", "part", "key", failed_alone(F.col("text")).alias("mask"), possible("key").alias("possible"))
            .join(firsts, "id", "left")
            .select("id", "part", (F.col("mask") + F.when(F.col("possible") & ~first, COPY).otherwise(0)).alias("mask")))


def _steps() -> Column:
    """Every step of every order: the order, the step, its filter's bit and the bits of those before it."""
    steps = []
    for order in itertools.permutations(FILTERS):
        bits = [1 << FILTERS.index(f) for f in order]
        steps += [{"filter_order": "".join(order), "step": i + 1, "bit": bit, "before": sum(bits[:i])} for i, bit in enumerate(bits)]
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, bit: int, before: int>>")


def filter_interactions(docs: DataFrame, labels: DataFrame, most_counters: int = MOST_COUNTERS) -> DataFrame:
    """What each filter removes from each language, at every step of all 120 orders.

    ``docs`` needs doc_id, text and lang, ``labels`` doc_id, quality and toxic;
    other columns are ignored.  Null texts count as empty and null languages as
    the empty name.  A null doc_id comes after all others, and rows with equal
    ids are not copies of each other.  A document with several labels is good or
    toxic if one of them says so; one without doc_id has none.  Texts of any length are read whole.  Without
    documents there are no rows.

    Columns: part, filter_order, step, and numbers of documents of the part: kept
    after this step, removed here, redundant (failing this filter, but removed
    before), unique_fails (failing no other filter), good_lost and toxic_lost
    (removed here), and shapley, what this filter removes in all orders together.
    """
    marked = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    masks = (failure_masks(docs, most_counters).join(marked, "id", "left").groupBy("part", "mask")
             .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                  F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))
             .groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks")))

    def total(where, of=lambda m: m["n"]) -> Column:
        return F.aggregate(F.filter("masks", where), F.lit(0).cast("long"), lambda sum_, m: sum_ + of(m))

    bit, before = F.col("at.bit"), F.col("at.before")
    fails = lambda m: m["mask"].bitwiseAND(bit) != 0
    gone = lambda m: m["mask"].bitwiseAND(before) != 0
    here = lambda m: fails(m) & ~gone(m)
    # Of the orders, a filter comes first among those that a document fails in one of as many as it fails.
    share = lambda m: m["n"] * F.floor(F.lit(120) / F.bit_count(m["mask"]))
    return masks.select("part", "masks", F.explode(_steps()).alias("at")).select(
        "part", "at.filter_order", "at.step",
        total(lambda m: ~fails(m) & ~gone(m)).alias("kept"), total(here).alias("removed"),
        total(lambda m: fails(m) & gone(m)).alias("redundant"), total(lambda m: m["mask"] == bit).alias("unique_fails"),
        total(here, lambda m: m["good"]).alias("good_lost"), total(here, lambda m: m["toxic"]).alias("toxic_lost"),
        total(fails, share).alias("shapley"))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filters' interactions over all documents, by language."""
    return filter_interactions(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
