"""SimHash near-duplicates.

A text's fingerprint has a bit for each majority among the hashes of its word
shingles.  Fingerprints within a few bits of each other are linked.  They are
compared as bit planes: plane b holds bit b of all fingerprints of a group, so
one machine word compares 64 of them, carry-save counters add up the distances,
and a group is left as soon as every distance in it is too large.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.common import join_by_text, read_table, stored, whole_groups
from shelfcast.llm.components import components

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
#: Fingerprints are cut into this many blocks more than the radius, so that many blocks stay equal.
EQUAL_BLOCKS = 3
#: Fingerprints compared with a group at a time, and shingles counted at a time.
QUERIES = 128
SHINGLES = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of UTF-8 text with A-Z lower-cased; repeated shingles count again, no words give 0."""
    import xxhash

    words = text.lower().split()  # bytes: only ASCII letters and ASCII white space
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([b" ".join(words)])
        total = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        total = len(words) - shingle_words + 1
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for done in range(0, total, SHINGLES):
        hashes = np.fromiter((digest(next(shingles), HASH_SEED) for _ in range(min(SHINGLES, total - done))), "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<u8")[0])


def _fingerprints(shingle_words: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py() or b"", shingle_words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(prints.view(np.int64))],
                                             [*batch.schema.names[:-1], "print"])
    return rows


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Row b holds bit b of every fingerprint, 64 fingerprints to a word."""
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    padded = np.zeros((64, -(-len(prints) // 64) * 64), np.uint8)
    padded[:, :len(prints)] = bits.T
    return np.packbits(padded, axis=1, bitorder="little").view("<u8")


def within_radius(planes: np.ndarray, queries: np.ndarray, radius: int, count: int) -> np.ndarray:
    """Which of ``count`` fingerprints are at most ``radius`` bits from each query: a row of booleans per query."""
    digits = radius.bit_length()
    start = (1 << digits) - 1 - radius  # so that the counter overflows just above the radius
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    shape = (len(queries), planes.shape[1])
    counter = [np.full(shape, full if start >> d & 1 else np.uint64(0)) for d in range(digits)]
    beyond = np.zeros(shape, np.uint64)
    for b in range(64):
        flipped = np.where(queries >> np.uint64(b) & np.uint64(1), full, np.uint64(0))
        carry = planes[b][None, :] ^ flipped[:, None]
        for d in range(digits):
            counter[d], carry = counter[d] ^ carry, counter[d] & carry
        beyond |= carry
        if b % 8 == 7 and (beyond == full).all():
            break
    return ~np.unpackbits(beyond.view(np.uint8), axis=1, bitorder="little")[:, :count].astype(bool)


def links_in_group(prints: np.ndarray, radius: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect every fingerprint with all that chains of near ones reach within the group.

    Reached fingerprints are compared only with those not reached yet, so a
    dense group costs little more than its size.
    """
    found, rest = [], prints
    while len(rest) > 1:
        front, rest = rest[:1], rest[1:]
        while len(front) and len(rest):
            queries, front = front[:QUERIES], front[QUERIES:]
            near = within_radius(bit_planes(rest), queries, radius, len(rest))
            hit = near.any(0)
            if hit.any():
                found.append((queries[near.argmax(0)[hit]], rest[hit]))
                front, rest = np.concatenate([front, rest[hit]]), rest[~hit]
    return found


def _links(radius: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["blocks", "same"]):
            same, prints = table["same"].to_numpy(), table["print"].to_numpy().view(np.uint64)
            blocks = table["blocks"].to_numpy()
            starts = np.flatnonzero(np.r_[True, (same[1:] != same[:-1]) | (blocks[1:] != blocks[:-1])])
            sizes = np.diff(np.r_[starts, len(same)])
            found = [link for s, n in zip(starts[sizes > 1], sizes[sizes > 1]) for link in links_in_group(prints[s:s + n], radius)]
            if found:
                ends = [np.concatenate(side).view(np.int64) for side in zip(*found)]
                yield pa.RecordBatch.from_arrays([pa.array(e) for e in ends], ["a", "b"])
    return rows


def _masks(radius: int) -> list[int]:
    """Bit masks of all choices of ``EQUAL_BLOCKS`` blocks; near fingerprints agree under one of them at least."""
    n = radius + EQUAL_BLOCKS
    edges = [round(64 * i / n) for i in range(n + 1)]
    block = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(n)]
    signed = [sum(block[i] for i in chosen) for chosen in combinations(range(n), EQUAL_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in signed]


def fingerprint_components(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Component of each distinct fingerprint (column ``print``), named by its smallest member: print, root."""
    distinct = prints.select("print").distinct()
    keys = F.array(*(F.struct(F.lit(i).alias("blocks"), F.col("print").bitwiseAND(F.lit(m)).alias("same"))
                     for i, m in enumerate(_masks(radius))))
    links = (distinct.select("print", F.explode(keys).alias("key")).select("key.*", "print")
             .repartition("blocks", "same").sortWithinPartitions("blocks", "same")
             .mapInArrow(_links(radius), "a long, b long"))
    found = components(links)
    return distinct.join(found, distinct["print"] == found["node"], "left").select("print", F.coalesce("root", "print").alias("root"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Fingerprint and component of every document.

    ``docs`` needs ``doc_id`` and ``text``; null texts count as empty, and all
    texts without words share fingerprint zero.  Exact copies have one
    fingerprint, so groups of copies cost one comparison.  Returns one row per
    input row: doc_id, text_key (hash of the text), print, root (the smallest
    fingerprint of the component) and component_id, the smallest doc_id
    reachable over links (null only if all of them are null).  Where ids are null
    or repeated, components can share a component_id, but never a root.
    """
    prints = stored(docs.select(F.col("doc_id"), F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("text"))
                    .mapInArrow(_fingerprints(shingle_words), "doc_id long, text_key long, print long"), "fingerprints")
    roots = stored(fingerprint_components(prints, radius), "components")
    least = prints.groupBy("print").agg(F.min("doc_id").alias("least")).join(roots, "print")
    named = least.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(roots.join(named, "root"), "print")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest doc_id, null last.

    Of rows that share that id, the one with the smallest hash of its text
    stays; of fully equal rows, one.
    """
    found = near_duplicates(docs, shingle_words, radius)
    first = F.struct(F.col("doc_id").isNull().alias("n"), F.col("doc_id").alias("d"), F.col("text_key").alias("t"))
    chosen = found.groupBy("root").agg(F.min(first).alias("of")).select(F.col("of.d").alias("doc_id"), F.col("of.t").alias("text_key"))
    order = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.lit(0))
    number = "_row_of_equal_ones"
    return (join_by_text(docs, chosen, "left_semi")
            .withColumn(number, F.row_number().over(order)).where(F.col(number) == 1).drop(number))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: three-word shingles, three bits."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
