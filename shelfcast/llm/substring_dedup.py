"""Substring deduplication: seed and extend.

Documents are joined on winnowed anchors of five words.  Each seed is extended
both ways, over all windows of 13 words that hold it, and a word is removed if
one of its windows also starts in an earlier document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import read_table
from shelfcast.llm.repeats import Method, removed_units, run_hashes, with_repeated_spans

WINDOW = 13
SEED = 5


def _word_codes(text: bytes) -> np.ndarray:
    from xxhash import xxh64_intdigest

    words = text.split()
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def _windows(text: bytes, units: np.ndarray, start: int, count: int) -> bytes:
    return run_hashes(units[start:start + count + WINDOW - 1], WINDOW).tobytes()


def _repeated(contents: list[bytes], counts: np.ndarray, ids: np.ndarray, keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A window is repeated if the same words start in a text with a smaller id."""
    docs = np.repeat(ids, counts)
    _, at = np.unique(np.frombuffer(b"".join(contents), np.uint64), return_inverse=True)
    least = np.full(at.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, at, docs)
    return docs > least[at]


METHOD = Method(WINDOW, SEED, _word_codes, _windows, _repeated)


def _kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"], batch["spans"]):
            words = (text.as_py() or b"").split()
            gone = removed_units(spans, len(words))
            rows.append((len(words), int(gone.sum()), b" ".join(w for w, g in zip(words, gone) if not g)))
        columns = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], ["doc_id", "text_key", "n_words", "n_removed", "kept"])


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every word in a 13-word window that also starts in a document with a smaller doc_id.

    ``docs`` needs doc_id and text.  Windows are judged on the input and
    compared by 64-bit hash, within groups that share an anchor.  Null and short
    texts lose nothing; rows with the same id don't count against each other.
    Returns a row per input row: doc_id, text_key, n_words, n_removed and kept
    (the remaining words, joined by spaces, as UTF-8).
    """
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, text_key long, n_words long, n_removed long, kept binary"
    return with_repeated_spans(docs, METHOD).mapInArrow(_kept, schema)


def document_word_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What substring deduplication removes from each document, with a digest of the rest."""
    return without_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
