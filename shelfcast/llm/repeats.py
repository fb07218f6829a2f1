"""Windows that occur more than once in a corpus, found from anchors.

A window is a number of consecutive units: bytes or words.  Its anchor is the
short run of units in it whose hash is smallest, so equal windows have equal
anchors.  Neighbouring windows mostly share theirs.  First, anchors that occur
once are dropped, and with them most of the corpus.  Then the windows around
each other anchor are brought together and compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import stored, whole_groups

FACTOR = 0x9E3779B97F4A7C15
#: Units of a text that are hashed at a time; the place of an anchor within them takes the low bits of a key.
PIECE_BITS = 20
#: Null ids come after all others.
LAST_ID = (1 << 63) - 1


class Windows(NamedTuple):
    """Stretches of neighbouring windows with one anchor each."""
    anchors: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


class Method(NamedTuple):
    window: int
    anchor: int
    #: Units of a text, as 64-bit codes.
    units: Callable[[bytes], np.ndarray]
    #: What the comparison needs to know of some neighbouring windows: text, units, first start, count.
    content: Callable[[bytes, np.ndarray, int, int], bytes]
    #: Which windows occur earlier, given the contents, counts, ids, text keys and starts of the stretches.
    repeated: Callable[[list[bytes], np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def run_hashes(units: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` units, put together from runs of doubling length."""
    done, result, part, size = 0, None, units.astype(np.uint64), 1
    while True:
        if length & size:
            result = part if result is None else result[:len(part) - done] * np.uint64(pow(FACTOR, size, 1 << 64)) + part[done:][:len(result)]
            done += size
        if size * 2 > length:
            return result[:len(units) - length + 1]
        part = part[:-size] * np.uint64(pow(FACTOR, size, 1 << 64)) + part[size:]
        size *= 2


def anchored_windows(units: np.ndarray, window: int, anchor: int) -> Windows:
    """All windows of a text, as stretches that share an anchor."""
    found = []
    for offset in range(0, len(units) - window + 1, 1 << PIECE_BITS):
        piece = units[offset:offset + (1 << PIECE_BITS) + window - 1]
        hashes = run_hashes(piece, anchor)
        hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(29)
        bits = np.uint64(PIECE_BITS + 1)
        least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
        width, reach = window - anchor + 1, 1
        while reach < width:
            step = min(reach, width - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
        places = least[starts] & np.uint64((1 << PIECE_BITS + 1) - 1)
        found.append((hashes[places.astype(np.int64)].view(np.int64), starts + offset, np.diff(np.r_[starts, len(least)])))
    return Windows(*(np.concatenate(x) for x in zip(*found))) if found else Windows(*(np.zeros(0, np.int64),) * 3)


def _anchors(method: Method):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = [anchored_windows(method.units(t.as_py() or b""), method.window, method.anchor).anchors for t in batch["text"]]
            anchors = np.concatenate(each or [np.zeros(0, np.int64)])
            ids = np.repeat(batch["key"].to_numpy(), [len(a) for a in each])
            _, first, at, n = np.unique(anchors, return_index=True, return_inverse=True, return_counts=True)
            again = n[at] > 1
            # One row of each anchor goes to the anchor's task; others of this batch are known to be repeated and may go anywhere.
            task = np.where(again, anchors * 31 + np.arange(len(anchors)), anchors)
            task[first] = anchors[first]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (task, anchors, ids, again)], ["task", "anchor", "key", "again"])
    return rows


def _repeated_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, ["task"]):
        task = table["task"].to_numpy()
        same = task[1:] == task[:-1]
        keep = np.r_[False, same] | np.r_[same, False] | table["again"].to_numpy(zero_copy_only=False)
        yield from table.select(["key", "anchor"]).filter(pa.array(keep)).to_batches()


def _stretches(method: Method):
    """The stretches around repeated anchors.

    If an earlier text of the batch has the same stretch, all its windows occur
    earlier.  Such a stretch goes on without content, to any task, so that a passage
    which many texts share doesn't gather in the task of its anchor.
    """
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            least: dict[bytes, int] = {}
            for doc, key, text_key, text, wanted in zip(*(batch[c].to_pylist() for c in ("id", "key", "text_key", "text")), batch["anchors"]):
                units = method.units(text or b"")
                found = anchored_windows(units, method.window, method.anchor)
                for i in np.flatnonzero(np.isin(found.anchors, wanted.values.to_numpy())):
                    start, count = int(found.starts[i]), int(found.counts[i])
                    content = method.content(text, units, start, count)
                    least[content] = min(doc, least.get(content, LAST_ID))
                    out.append((int(found.anchors[i]), doc, key, text_key, start, count, content))
            if out:
                anchors, docs, keys, text_keys, starts, counts, contents = zip(*out)
                contents = [c if least[c] == doc else None for c, doc in zip(contents, docs)]
                anywhere = np.array(keys) * 31 + np.array(starts)
                tasks = np.where([c is None for c in contents], anywhere, anchors)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (tasks, anchors, docs, keys, text_keys, starts, counts)] + [pa.array(contents, pa.binary())],
                    ["task", "anchor", "id", "key", "text_key", "start", "count", "content"])
    return rows


def _repeated(method: Method, anchors: np.ndarray, contents: list[bytes], counts: np.ndarray, ids: np.ndarray,
              keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which windows occur earlier.

    If a whole stretch occurs with a smaller id, so do all its windows.  Of the
    others only those are compared that still share their anchor.
    """
    number: dict[bytes, int] = {}
    same = np.fromiter((number.setdefault(c, len(number)) for c in contents), np.int64, len(contents))
    least = np.full(len(number), LAST_ID)
    np.minimum.at(least, same, ids)
    later = ids > least[same]
    _, group = np.unique(anchors, return_inverse=True)
    rest = np.flatnonzero(~later & (np.bincount(group, ~later)[group] > 1))
    result = np.repeat(later, counts)
    if len(rest):
        chosen = np.zeros(len(contents), bool)
        chosen[rest] = True
        result[np.repeat(chosen, counts)] = method.repeated(
            [contents[i] for i in rest], counts[rest], ids[rest], keys[rest], starts[rest])
    return result


def _spans(method: Method):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["task"]):
            keys, text_keys, starts, counts = (table[c].to_numpy() for c in ("key", "text_key", "start", "count"))
            settled = table["content"].is_null().to_numpy()
            repeated = np.repeat(settled, counts)
            if not settled.all():
                rest = table.filter(pa.array(~settled))
                repeated[np.repeat(~settled, counts)] = _repeated(
                    method, rest["anchor"].to_numpy(), rest["content"].to_pylist(),
                    *(rest[c].to_numpy() for c in ("count", "id", "text_key", "start")))
            row = np.repeat(np.arange(len(counts)), counts)
            at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            ends = np.r_[row[1:] != row[:-1], True]
            opens = repeated & np.r_[True, ~repeated[:-1] | ends[:-1]]
            closes = repeated & (ends | np.r_[~repeated[1:], True])
            of = row[opens]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (keys[of], text_keys[of], starts[of] + at[opens], starts[of] + at[closes] + method.window)],
                ["key", "text_key", "first", "end"])
    return rows


def order_id(doc_id: Column) -> Column:
    return F.coalesce(doc_id.cast("long"), F.lit(LAST_ID))


def with_repeated_spans(docs: DataFrame, method: Method) -> DataFrame:
    """doc_id, text_key and text (bytes) of each row, with ``spans``: the units to remove, as first and end.

    Texts are ordered by doc_id, null last.  Rows with the same id and text
    count as one text; different texts with the same id are on a par, neither
    is earlier.  ``spans`` is null where nothing repeats.  The exchange of texts
    by id, or by their hash where it is null, serves both joins.
    """
    text_key = F.xxhash64("text")
    texts = docs.select(order_id(F.col("doc_id")).alias("id"), F.coalesce(F.col("doc_id").cast("long"), text_key).alias("key"),
                        text_key.alias("text_key"), F.col("text").cast("binary").alias("text"))
    anchors = (texts.select("key", "text").mapInArrow(_anchors(method), "task long, anchor long, key long, again boolean")
               .repartition("task").sortWithinPartitions("task")
               .mapInArrow(_repeated_anchors, "key long, anchor long"))
    wanted = stored(anchors.groupBy("key").agg(F.collect_set("anchor").alias("anchors")), "anchors")
    dealt = texts.repartition("key")
    stretches = dealt.join(wanted, "key").select("id", "key", "text_key", "text", "anchors").mapInArrow(
        _stretches(method), "task long, anchor long, id long, key long, text_key long, start long, count long, content binary")
    spans = (stretches.repartition("task").sortWithinPartitions("task")
             .mapInArrow(_spans(method), "key long, text_key long, first long, end long")
             .groupBy("key").agg(F.collect_set(F.struct("text_key", "first", "end")).alias("spans")))
    own = F.filter("spans", lambda s: s["text_key"] == F.col("text_key"))
    doc_id = F.when(F.col("id") != LAST_ID, F.col("id")).cast(dict(docs.dtypes)["doc_id"])
    return dealt.join(spans, "key", "left").select(doc_id.alias("doc_id"), "text_key", "text", own.alias("spans"))


def removed_units(spans: pa.Scalar, size: int) -> np.ndarray:
    """Marks the units of a text that lie in its spans."""
    edges = np.zeros(size + 1, np.int32)
    if spans.is_valid and len(spans):
        np.add.at(edges, spans.values.field("first").to_numpy(), 1)
        np.add.at(edges, spans.values.field("end").to_numpy(), -1)
    return np.cumsum(edges[:-1]) > 0
