"""Helpers shared by the corpus operators: input columns, stored intermediate tables, grouped batches."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import checkpoint_root

#: Words are runs of characters other than the space and the controls from tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps read the files, so a lost executor costs no recomputation and
    values that depend on the order of rows stay as they were written.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_by_text(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Semi or anti join of ``docs`` with rows of doc_id and text_key (hash of the text); null ids are equal.

    Only these columns are looked at, so ``docs`` may have any others.
    """
    same = F.col("docs.doc_id").eqNullSafe(F.col("found.doc_id")) & (F.xxhash64("docs.text") == F.col("found.text_key"))
    return docs.alias("docs").join(found.select("doc_id", "text_key").alias("found"), same, how)


def words(text: Column) -> Column:
    """The words of a text in order; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def whole_groups(batches: Iterable[pa.RecordBatch], key: list[str]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no group is cut in two."""
    kept: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not table.num_rows:
            continue
        columns = [table[k].to_numpy() for k in key]
        last = np.ones(len(table), bool)
        for c in columns:
            last &= c == c[-1]
        start = int(np.argmax(last))
        before = kept and all(kept[0][k][0].as_py() == table[k][0].as_py() for k in key)
        if kept and (start or not before):
            if before:
                first = np.ones(len(table), bool)
                for c in columns:
                    first &= c == c[0]
                cut = int(np.argmin(first)) if not first.all() else len(table)
                yield pa.concat_tables([*kept, table.slice(0, cut)]).combine_chunks()
                table, start = table.slice(cut), start - cut
            else:
                yield pa.concat_tables(kept).combine_chunks()
            kept = []
        if start:
            yield table.slice(0, start).combine_chunks()
        kept.append(table.slice(start))
    if kept:
        yield pa.concat_tables(kept).combine_chunks()
