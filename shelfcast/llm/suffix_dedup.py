"""Suffix-array deduplication: remove long byte strings that occur earlier in the corpus.

Suffixes that may share a long prefix are dealt to one task by an anchor in that
prefix.  There they are sorted with a difference cover: the suffixes at two of
every three places are ranked by their first three symbols, equal ranks are
settled by sorting the string of ranks in the same way, and the remaining
suffixes are merged in by their first symbol and the next rank.  Equal prefixes
then lie side by side.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import read_table
from shelfcast.llm.repeats import Method, removed_units, with_repeated_spans

#: Bytes that must be equal.
LENGTH = 100
ANCHOR = 20
#: Prefixes compared at a time.
COMPARED = 1 << 18


def sorted_places(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Places in the order of several columns of small whole numbers, and where in that order a new row begins.

    Numbers are packed into one word with their place, so that plain sorting does.
    """
    n = len(columns[0])
    place_bits = n.bit_length()
    width = max(1, max(int(c.max(initial=0)) for c in columns).bit_length())
    at_once = max(1, (63 - place_bits) // width)
    places, order = np.arange(n), None
    new = np.zeros(n, bool)
    for end in range(len(columns), 0, -at_once):
        key = np.zeros(n, np.int64)
        for column in columns[max(0, end - at_once):end]:
            key = key << width | column
        packed = (key if order is None else key[order]) << place_bits | places
        packed.sort()
        if at_once >= len(columns):
            new[1:] = packed[1:] >> place_bits != packed[:-1] >> place_bits
        packed &= (1 << place_bits) - 1
        order = packed if order is None else order[packed]
    if at_once < len(columns):
        for column in columns:
            ordered = column[order]
            new[1:] |= ordered[1:] != ordered[:-1]
    return order, new


def suffix_ranks(text: np.ndarray) -> np.ndarray:
    """Rank of every suffix of a sequence of positive integers, in linear recursion on two thirds of it."""
    n = len(text)
    if n < 4:
        order = sorted(range(n), key=lambda i: text[i:].tolist())
        ranks = np.empty(n, np.int64)
        ranks[order] = np.arange(n)
        return ranks
    padded = np.r_[text.astype(np.int64), 0, 0, 0]
    sample = np.r_[np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)]  # a suffix of zeros parts the two halves
    order, new = sorted_places([padded[sample], padded[sample + 1], padded[sample + 2]])
    names = np.empty(len(order), np.int64)
    names[order] = np.cumsum(new) + 1
    ranks = names - 1 if new.sum() == len(new) - 1 else suffix_ranks(names)
    rank = np.zeros(n + 3, np.int64)
    rank[sample] = ranks + 1
    rank[n:] = 0
    by_rank = np.empty(len(sample), np.int64)
    by_rank[ranks] = sample
    sample = by_rank[by_rank < n]
    wide, top = n + 3, int(padded.max()) + 1
    rest = np.arange(0, n, 3)
    rest = rest[sorted_places([padded[rest], rank[rest + 1]])[0]]
    first, second = sample[sample % 3 == 1], sample[sample % 3 == 2]
    # Against places one after a multiple of three, one symbol and a rank decide; against the others, two symbols and a rank.
    low_first = np.searchsorted(padded[first] * wide + rank[first + 1], padded[rest] * wide + rank[rest + 1])
    pairs = padded[np.r_[second, rest]] * top + padded[np.r_[second, rest] + 1]
    if top * top * wide >= 1 << 63:
        pairs = np.unique(pairs, return_inverse=True)[1]
    low_second = np.searchsorted(pairs[:len(second)] * wide + rank[second + 2], pairs[len(second):] * wide + rank[rest + 2])
    place = np.arange(len(rest)) + low_first + low_second
    result = np.empty(n, np.int64)
    result[rest] = place
    free = np.ones(n, bool)
    free[place] = False
    result[sample] = np.flatnonzero(free)
    return result


def _repeated(contents: list[bytes], counts: np.ndarray, ids: np.ndarray, keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    data = np.frombuffer(b"".join(contents), np.uint8)
    order = np.empty(len(data), np.int64)
    order[suffix_ranks(data.astype(np.int64) + 1)] = np.arange(len(data))
    sizes = np.fromiter(map(len, contents), np.int64, len(contents))
    row = np.repeat(np.arange(len(contents)), sizes)
    at = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = order[at[order] < counts[row[order]]]  # suffixes with a whole window before the content's end
    prefixes = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    new = np.ones(len(order), bool)
    for i in range(1, len(order), COMPARED):
        these = order[i - 1:i + COMPARED]
        new[i:i + COMPARED] = (prefixes[these[1:]] != prefixes[these[:-1]]).any(1)
    shared = ~(new & np.r_[new[1:], True])  # a window that occurs once has no other beside it
    order, new = order[shared], new[shared]
    if not len(order):
        return np.zeros(int(counts.sum()), bool)
    group = np.cumsum(new) - 1
    r, place = row[order], starts[row[order]] + at[order]
    earliest = np.lexsort((place, keys[r], ids[r], group))
    g, doc, key, order = group[earliest], ids[r][earliest], keys[r][earliest], order[earliest]
    place = place[earliest]
    lead = np.flatnonzero(np.r_[True, g[1:] != g[:-1]])
    texts = np.flatnonzero(np.r_[True, (g[1:] != g[:-1]) | (doc[1:] != doc[:-1]) | (key[1:] != key[:-1])])
    first_place = np.repeat(place[texts], np.diff(np.r_[texts, len(g)]))
    found = np.zeros(len(data), bool)
    found[order] = (doc > doc[lead][g]) | (place > first_place)
    return found[at < counts[row]]


METHOD = Method(LENGTH, ANCHOR, lambda text: np.frombuffer(text, np.uint8),
                lambda text, units, start, count: text[start:start + count + LENGTH - 1], _repeated)


def _kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"], batch["spans"]):
            data = np.frombuffer(text.as_py() or b"", np.uint8)
            gone = removed_units(spans, len(data))
            rows.append((len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), data[~gone].tobytes()))
        columns = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], *(columns or [])], ["doc_id", "text_key", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte that lies in a 100-byte string which also starts earlier.

    ``docs`` needs doc_id and text.  Earlier means in a text with a smaller
    doc_id or further ahead in the same text; strings are judged on the input.
    Null and short texts lose nothing.  Returns a row per input row: doc_id,
    text_key, n_bytes, n_removed, n_spans and kept (the remaining bytes; a
    character may be cut).
    """
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, text_key long, n_bytes long, n_removed long, n_spans long, kept binary"
    return with_repeated_spans(docs, METHOD).mapInArrow(_kept, schema)


def with_repeats_removed(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns, the repeated strings cut out of ``text`` and ``n_chars`` counted anew.

    A character of which a part is cut is dropped whole, and so is a document
    that lost all its text.
    """
    kept = (without_repeats(docs).dropDuplicates(["doc_id", "text_key"])
            .where((F.col("n_removed") < F.col("n_bytes")) | (F.col("n_bytes") == 0))
            .select("doc_id", "text_key", F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit("")).alias("text")))
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.struct(*others).alias("row")).alias("docs")
    joined = rows.join(kept.alias("kept"), F.col("docs.doc_id").eqNullSafe(F.col("kept.doc_id"))
                       & (F.col("docs.text_key") == F.col("kept.text_key")))
    values = {"text": F.col("kept.text"), "n_chars": F.length("kept.text").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return joined.select(*(values.get(c, F.col("docs.row")[c]).alias(c) for c in docs.columns))


def document_byte_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What suffix-array deduplication removes from each document, with a digest of the rest."""
    return without_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
