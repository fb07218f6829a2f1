"""Named tables in a data folder.

A data folder holds one Parquet dataset per table, ``<folder>/<name>.parquet``.
Each table is read with its declared schema so that a missing or retyped
column fails at once instead of changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast import schemas

TABLE_SCHEMAS = {
    "daily_sales": schemas.RAW_DAILY_SALES,
    "pos_lines": schemas.POS_LINE,
    "whatif_requests": schemas.WHATIF_REQUEST,
    "forecast_docs": schemas.FORECAST_DOC,
    "alert_docs": schemas.ALERT_DOC,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    from shelfcast.session import use_utc
    use_utc(spark)
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(data_dir, name))
    if schema is not None:
        df = df.select(*[f.name for f in schema.fields])
    return df
