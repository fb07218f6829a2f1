"""Stored tables: append-only writes, so that no run ever deletes data.

* Result tables (forecasts, batch alerts) are written one run at a time
  into a ``run_id`` partition.  Readers take the latest run.  A run with no
  rows writes nothing, which leaves the previous run current.  Batch and
  stream alerts live in separate tables, so replacing one never touches the
  other.
* The history table is a log of versions.  A merge appends only rows that
  are newer than the stored version of their (store, family, date), so
  applying the same load twice appends nothing, and the current history
  (latest version per key) does not depend on the order of the loads.  It
  is partitioned by month of sale, and a merge reads only the months it touches.
* Quarantine and report tables are plain appends.

All paths come from the caller; nothing here removes files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from shelfcast.schemas import HISTORY, HISTORY_KEYS
from shelfcast.session import new_run_id
from shelfcast.sources.history import latest_versions


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (checked through Hadoop)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def append_run(df: DataFrame, path: str, fmt: str = "parquet", run_id: str | None = None,
               partition_by: tuple[str, ...] = ()) -> str | None:
    """Append ``df`` as a new run of a result table; skip an empty result.

    Returns the run id written, or None when the result was empty and the
    stored rows were left as they are.
    """
    run_id = run_id or new_run_id()
    (df.withColumn("run_id", F.lit(run_id))
       .write.format(fmt).mode("append").partitionBy("run_id", *partition_by).save(path))
    return run_id if path_exists(df.sparkSession, f"{path}/run_id={run_id}") else None


def read_latest_run(spark: SparkSession, path: str, fmt: str = "parquet",
                    schema: T.StructType | None = None) -> DataFrame:
    """The rows of the latest run of a result table (without the run column).

    With a ``schema``, a table that no run has written yet is empty; without
    one it is an error.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        if not path_exists(spark, path):
            return spark.createDataFrame([], schema)
        reader = reader.schema(T.StructType([*schema.fields, T.StructField("run_id", T.StringType())]))
    df = reader.load(path)
    latest = df.select(F.max("run_id")).scalar()
    return df.where(F.col("run_id") == latest).drop("run_id")


def published(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Store ``df`` as the current run of ``path`` and return what is stored now:
    these rows, or those of the run before when there are none."""
    append_run(df, path, partition_by=partition_by)
    return read_latest_run(df.sparkSession, path, schema=df.schema).select(df.columns)


def read_history_store(spark: SparkSession, path: str, months: list[str] | None = None) -> DataFrame | None:
    """The stored version log, or None when it does not exist yet; only the given months, if any."""
    if not path_exists(spark, path):
        return None
    rows = spark.read.schema(T.StructType([*HISTORY.fields, T.StructField("month", T.StringType())])).parquet(path)
    return (rows if months is None else rows.where(F.col("month").isin(months))).drop("month")


def merge_history(spark: SparkSession, new_rows: DataFrame, path: str) -> int:
    """Merge validated rows into the history store at ``path``.

    Only the latest version of each key among ``new_rows`` is considered, and
    it is appended only when it beats the stored current version (later
    ``ingested_at``, then larger ``id``).  Only the months that the new rows fall
    into are read.  Returns the number of rows appended.
    """
    candidates = latest_versions(new_rows.select(*HISTORY.names)).withColumn("month", F.date_format("date", "yyyy-MM")).checkpoint(eager=True)
    months = [r["month"] for r in candidates.select("month").distinct().collect()]
    stored = read_history_store(spark, path, months)
    if stored is not None:
        current = latest_versions(stored).select(
            *HISTORY_KEYS, F.struct("ingested_at", "id").alias("_stored"))
        # Materialise the rows to append before writing: the same folder is read here.
        candidates = (candidates.join(current, HISTORY_KEYS, "left")
                      .where(F.col("_stored").isNull()
                             | (F.struct("ingested_at", "id") > F.col("_stored")))
                      .drop("_stored").checkpoint(eager=True))
    n = candidates.count()
    if n:
        candidates.repartition("month").write.mode("append").partitionBy("month").parquet(path)
    return n


def current_stored_history(spark: SparkSession, path: str) -> DataFrame:
    """One row per (store, family, date) from the history store."""
    stored = read_history_store(spark, path)
    if stored is None:
        raise FileNotFoundError(f"no history store at {path}")
    return latest_versions(stored)


def read_first_available(spark: SparkSession, sources: list[dict]) -> DataFrame:
    """Read the first source, in the given order, that exists and has rows.

    Each source is a dict with ``path`` and optionally ``format``, ``schema``
    and ``options``.  A source that is missing, unreadable or empty is
    skipped; when none has rows a ``ValueError`` names them all.
    """
    tried = []
    for src in sources:
        fmt = src.get("format", "parquet")
        path = src["path"]
        try:
            if not path_exists(spark, path):
                tried.append(f"{path} (missing)")
                continue
            reader = spark.read.format(fmt)
            if src.get("schema") is not None:
                reader = reader.schema(src["schema"])
            if src.get("options"):
                reader = reader.options(**src["options"])
            df = reader.load(path)
            if df.isEmpty():
                tried.append(f"{path} (empty)")
                continue
            return df
        except AnalysisException as exc:
            tried.append(f"{path} ({exc.__class__.__name__})")
    raise ValueError("no history source has rows: " + ", ".join(tried))
