"""Load ``key,value`` text lines as typed pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nthwise.functions.numbers import normalize_negative_zero, parse_double, parse_int


def parse_pairs(lines_df: DataFrame, line_col: str, *, key: str = "key") -> DataFrame:
    """Parse ``line_col``, adding an ``accepted`` flag, an int column named by ``key`` and a double ``value``.

    A line is accepted if it is a 32-bit integer and a number separated by one comma. Malformed
    lines get a null key and value and never fail the job.
    """
    fields = F.split(line_col, ",", 3)
    pair = F.struct(
        parse_int(fields[0]).alias("key"),
        normalize_negative_zero(parse_double(fields[1])).alias("value"),
    )
    parsed_df = lines_df.withColumn("_pair", F.when(F.array_size(fields) == 2, pair))
    is_valid = F.isnotnull("_pair.key") & F.isnotnull("_pair.value")
    typed_exprs = {
        key: F.when(is_valid, F.col("_pair.key")),
        "value": F.when(is_valid, F.col("_pair.value")),
    }
    return parsed_df.withColumns({"accepted": is_valid, **typed_exprs}).drop("_pair")


def load_lines(
    lines_df: DataFrame, line_col: str, path: str, *, key: str = "key"
) -> DataFrame:
    """Write the pairs to ``path/accepted=true`` and all other lines, unchanged, to ``path/accepted=false``.

    Each line is parsed once. Other columns, such as a line's id, stay in both parts. Returns them as one table,
    without the text.
    """
    parsed_df = parse_pairs(
        lines_df.withColumnRenamed(line_col, "_line"), "_line", key=key
    )
    other_cols = [name for name in lines_df.columns if name != line_col]
    raw_col = f"raw_{line_col}" if line_col in ("accepted", key, "value") else line_col
    output_df = parsed_df.select(
        *other_cols,
        "accepted",
        key,
        "value",
        F.when(~F.col("accepted"), F.col("_line")).alias(raw_col),
    )
    output_df.write.partitionBy("accepted").parquet(path)
    return (
        lines_df.sparkSession.read.schema(output_df.schema)
        .parquet(path)
        .select(*other_cols, "accepted", key, "value")
    )
