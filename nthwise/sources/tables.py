"""Read Parquet tables with an inferred or declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a named table under ``data_dir``. It may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named table, inferring the schema from its files."""
    return spark.read.parquet(table_path(data_dir, name))


def read_declared(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a table with the given schema, matching fields by name without casting values.

    Undeclared columns are dropped, and declared columns missing from the files are null. A type mismatch
    raises ``TypeError`` here; if only some files differ, the failure occurs when those files are read.
    """
    df = spark.read.schema(schema).parquet(path)
    if not df.inputFiles():
        return df
    stored = {
        field.name.lower(): field.dataType.simpleString()
        for field in spark.read.parquet(path).schema
    }
    for field in df.schema:
        declared = field.dataType.simpleString()
        if stored.get(field.name.lower(), declared) != declared:
            raise TypeError(
                f"column {field.name!r} is declared {declared} but stored as {stored[field.name.lower()]}"
            )
    return df
