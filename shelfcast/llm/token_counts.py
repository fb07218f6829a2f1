"""Token counts without token ids.

Byte-level BPE never merges across pre-tokens, and a run of white space always
starts a new one.  So a text has as many tokens as its stretches of "white
space, then other characters" have pieces.

Documents are taken in blocks.  A block stores which of its documents hold which
stretch, and sends its distinct stretches out, dealt by hash.  Where they meet
those of other blocks, each distinct stretch of the corpus is encoded once.  Its
number of pieces goes back to the blocks, which add up their documents' tokens.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import read_table, stored

TOKEN_LIMIT = 1024
#: Most bytes of text in a block, unless a single text has more, and most documents: their places take two bytes.
BLOCK_BYTES, BLOCK_DOCS = 1 << 23, 1 << 16

#: Rows with a bucket hold a block's stretches of that bucket.  One row without holds the documents: for each
#: stretch, in the order of the buckets, how many hold it, and for each of those its place and number of times.
BLOCKS = "block long, bucket int, stretches binary, doc_ids binary, sizes binary, held binary, places binary, times binary"

#: White space as Unicode defines it: Python's class without the four separator controls.
_STRETCH = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


def _stretches(text: str, special: re.Pattern | None) -> list[str]:
    """The stretches of a text; a special string stands alone, marked by a null character."""
    if not special or not special.search(text):
        return _STRETCH.findall(text)
    found = []
    for i, part in enumerate(special.split(text)):
        found += ["\0" + part] if i % 2 else _STRETCH.findall(part)
    return found


def _special_strings(tokenizer) -> re.Pattern | None:
    names = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
    return re.compile(f"({'|'.join(sorted(names, key=len, reverse=True))})") if names else None


def _packed(values: pa.Array) -> bytes:
    """A column of values as compressed bytes: a quarter of what they take as a row's array."""
    batch = pa.record_batch([values], ["values"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pa.Array:
    return pa.ipc.open_stream(data).read_next_batch()[0]


def _blocks(tokenizer_json: str, buckets: int):
    def block_rows(block: int, ids: pa.Array, texts: list[str], sizes: np.ndarray, special) -> pa.RecordBatch:
        each = [_stretches(t, special) for t in texts]
        coded = pa.array(chain.from_iterable(each), pa.string()).dictionary_encode()
        bucket = (pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False)) % buckets).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        place = np.repeat(np.arange(len(each)), [len(x) for x in each])
        pairs, times = np.unique(rank[coded.indices.to_numpy()] << 16 | place, return_counts=True)
        held = np.bincount(pairs >> 16, minlength=len(order))
        filled, starts = np.unique(bucket[order], return_index=True)
        stretches, n = coded.dictionary.take(pa.array(order)), len(filled)
        lists = [_packed(stretches[a:b]) for a, b in zip(starts, [*starts[1:], len(order)])]
        of_documents = (ids, pa.array(sizes), pa.array(held.astype(np.uint32)), pa.array((pairs & 0xFFFF).astype(np.uint16)),
                        pa.array(times.astype(np.uint32)))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(n + 1, block)), pa.array([*filled.tolist(), None], pa.int32()), pa.array([*lists, None], pa.binary()),
             *(pa.array([None] * n + [_packed(x)], pa.binary()) for x in of_documents)],
            ["block", "bucket", "stretches", "doc_ids", "sizes", "held", "places", "times"])

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        special = _special_strings(Tokenizer.from_str(tokenizer_json))
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch["text"].cast(pa.binary())), 0).to_numpy().astype(np.int64)
            start = 0
            while start < batch.num_rows:
                fit = int(np.searchsorted(np.cumsum(sizes[start:start + BLOCK_DOCS]), BLOCK_BYTES, "right"))
                part = slice(start, start + max(fit, 1))
                texts = [t or "" for t in batch["text"][part].to_pylist()]
                yield block_rows(block, batch["doc_id"][part], texts, sizes[part], special)
                start, block = part.stop, block + 1
    return rows


def _pieces(tokenizer_json: str):
    """The number of pieces of each stretch, in lists as they came.  Rows are sorted by bucket."""
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        tokenizer = Tokenizer.from_str(tokenizer_json)
        special = _special_strings(tokenizer)
        current, known = None, {}
        for batch in batches:
            counts = []
            for bucket, packed in zip(batch["bucket"].to_pylist(), batch["stretches"].to_pylist()):
                stretches = _unpacked(packed).to_pylist()
                if bucket != current:
                    current, known = bucket, {}
                new = [s for s in stretches if s not in known]
                alone = {s for s in new if special and s[:1] == "\0" and special.fullmatch(s[1:])}
                coded = tokenizer.encode_batch_fast(["" if s in alone else s for s in new], add_special_tokens=False)
                known.update((s, 1 if s in alone else len(e)) for s, e in zip(new, coded))
                counts.append(_packed(pa.array([known[s] for s in stretches], pa.uint32())))
            yield pa.RecordBatch.from_arrays([batch["block"], batch["bucket"], pa.array(counts, pa.binary())], ["block", "bucket", "pieces"])
    return rows


def _totals(pieces: pa.Table, documents: pa.Table) -> pa.Table:
    """The documents of a block with their tokens."""
    each = np.concatenate([np.zeros(0, np.uint32), *(_unpacked(x).to_numpy() for x in pieces.sort_by("bucket")["pieces"].to_pylist())])
    ids, sizes, held, places, times = (_unpacked(documents[c][0].as_py()) for c in ("doc_ids", "sizes", "held", "places", "times"))
    tokens = np.bincount(places.to_numpy(), np.repeat(each, held.to_numpy()).astype(float) * times.to_numpy(), minlength=len(ids))
    return pa.table({"doc_id": ids, "n_bytes": sizes, "n_tokens": tokens.astype(np.int64)})


def token_counts(docs: DataFrame, tokenizer_json: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Tokens of every text as the tokenizer's library gives them, without added begin or end tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row, repeated rows included: doc_id, n_bytes (UTF-8),
    n_tokens and over_limit.  Null and empty texts have no bytes and no tokens.
    The tokenizer must be a byte-level one that adds no space before a text.

    Texts of any length are read whole; a text larger than a block is one of its own.
    The blocks are stored before they are used, so that a task that runs again finds
    the same documents in them.
    """
    split = json.loads(tokenizer_json)["pre_tokenizer"] or {}
    if split.get("type") != "ByteLevel" or split.get("add_prefix_space"):
        raise ValueError("token_counts needs a byte-level tokenizer that adds no prefix space")
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                    .mapInArrow(_blocks(tokenizer_json, buckets), BLOCKS), "token-blocks")
    pieces = (blocks.where("bucket IS NOT NULL").select("block", "bucket", "stretches")
              .repartition("bucket").sortWithinPartitions("bucket")
              .mapInArrow(_pieces(tokenizer_json), "block long, bucket int, pieces binary"))
    documents = blocks.where("bucket IS NULL").select(F.col("block").alias("of"), "doc_ids", "sizes", "held", "places", "times")
    return (pieces.groupBy("block").cogroup(documents.groupBy("of"))
            .applyInArrow(_totals, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents with the 50,000-entry byte-level BPE vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(read_table(spark, data_dir, "documents"),
                        Path(folder, "byte_bpe_50k.json").read_text(encoding="utf-8"))
