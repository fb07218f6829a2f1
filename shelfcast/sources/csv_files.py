"""CSV files with a header: ordinary ones from anywhere, and extracts written here.

Columns are found by name in each file, so files of one folder may have theirs in
different orders.  An extract is written as a new version beside earlier ones and
counts from the moment it is complete, so a reader never meets parts of two.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.session import new_run_id

#: Quotes inside text are doubled, a backslash is a plain character and spaces stay.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
#: An unquoted empty field is null and a quoted one is empty text; no text equals the mark for null.
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "nullValue": "\u0000null", "emptyValue": "", "mode": "FAILFAST"}
VERSION = "version-"


def write_csv(df: DataFrame, path: str) -> str:
    """Write a CSV extract with a header as the new version of ``path``; returns the version's folder.

    Readers go on with the version before until this one is complete.  Nothing
    reads older versions any more, so they may be deleted at any time.
    """
    version = f"{path.rstrip('/')}/{VERSION}{new_run_id()}"
    df.write.options(**CSV_OPTIONS).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(version)
    return version


def current_version(spark: SparkSession, path: str) -> str:
    """The folder of the latest complete version of an extract; any other path as it is."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{VERSION}*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    complete = [str(s.getPath().getParent().toString()) for s in fs.globStatus(pattern) or []]
    return max(complete, default=path)


def _files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files of a path, by the column names in their first line."""
    lines = (spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start")
             .where((F.col("file_block_start") == 0) & (F.trim("value") != ""))
             .withColumn("line", F.monotonically_increasing_id()))
    files = defaultdict(list)
    for row in lines.groupBy("file_path").agg(F.min_by("value", "line").alias("header")).collect():
        names = next(csv.reader([row["header"].removeprefix("\ufeff")]))
        files[tuple(n.strip().lower() for n in names)].append(unquote(row["file_path"]))
    return files


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header, whoever wrote them, as the columns of ``schema``.

    ``path`` is a file, a folder, a pattern or an extract.  Columns are matched by
    name, whatever their order and case; of equal names the first counts.  One that
    a file lacks is null there, others are left out.  A value that doesn't fit its
    column's type, such as text in a column of numbers, makes the query fail with
    the record in question.

    One pass over the lines finds each file's header; files with equal headers are
    then read together.  A file is read by one task, since a quoted line break
    can't be told from the end of a record elsewhere.
    """
    path = current_version(spark, path)
    files = _files_by_header(spark, path)
    if not files:
        return spark.createDataFrame([], schema)
    parts = []
    for names, paths in files.items():
        places = {f.name: names.index(f.name.lower()) for f in schema.fields if f.name.lower() in names}
        declared = {place: schema[name].dataType for name, place in places.items()}
        by_place = T.StructType([T.StructField(f"_{i}", declared.get(i, T.StringType())) for i in range(len(names))])
        literal = [re.sub(r"([\\{}\[\]*?])", r"\\\1", p) for p in paths]
        df = spark.read.options(**READ_OPTIONS).schema(by_place).csv(path if len(files) == 1 else literal)
        parts.append(df.select(*[(F.col(f"_{places[f.name]}") if f.name in places else F.lit(None).cast(f.dataType)).alias(f.name)
                                 for f in schema.fields]))
    return reduce(DataFrame.unionAll, parts)
