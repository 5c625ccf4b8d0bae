"""Read the sales CSV files (with headers) that stores upload, strictly validating each field.

Fields are split on commas outside double quotes, stripped of enclosing quotes and never trimmed.
A missing or malformed field becomes null without affecting the other fields, so a malformed
line never fails the load.
"""

from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shelfcast.sources.storage import AtomicFolder
from shelfcast.sources.tables import SALES_SCHEMA, SCHEMAS

InputFormat = Literal["parquet", "csv", "lines"]

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_INTEGER_PATTERN = "[+-]?[0-9]+"
# CSV fields in column order, each with its validation regex and data type.
FIELD_SPECS = {
    "date": (_DATE_PATTERN, "date"),
    "store": (_INTEGER_PATTERN, "bigint"),
    "item": (_INTEGER_PATTERN, "bigint"),
    "sales": (_INTEGER_PATTERN, "int"),
}
# Fast path: nearly all lines are well-formed and unquoted, so one match replaces one per field.
_PLAIN_LINE_PATTERN = rf"\A{','.join(pattern for pattern, _ in FIELD_SPECS.values())}\z"


def read_sales(
    spark: SparkSession, path: str, input_format: InputFormat | None = None
) -> DataFrame:
    """Read ``date, store, item, sales`` rows.

    ``input_format`` is "parquet" for a typed table, "csv" for headed CSV files, or "lines" for
    a Parquet table of their numbered lines. Left out, it is "parquet" if the path or the files in
    it are named ``*.parquet``, and otherwise "csv".
    """
    input_format = input_format or ("parquet" if _is_parquet(spark, path) else "csv")
    if input_format == "parquet":
        return spark.read.schema(SALES_SCHEMA).parquet(path)
    if input_format == "lines":
        return parse_lines(drop_headers(_read_line_table(spark, path))).select(
            *FIELD_SPECS
        )
    if input_format == "csv":
        return parse_lines(_skip_header_lines(spark.read.text(path))).select(
            *FIELD_SPECS
        )
    raise ValueError(f"unknown input format {input_format!r}")


def read_holidays(spark: SparkSession, path: str) -> DataFrame:
    """Read ``holiday, ds, lower_window, upper_window`` from Parquet or from headed CSV."""
    reader = spark.read.schema(SCHEMAS["holidays"])
    if _is_parquet(spark, path):
        return reader.parquet(path)
    return reader.csv(path, header=True, escape='"', mode="FAILFAST")


def read_data_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read ``file_name, line`` for all non-header lines, as a batch or as a stream."""
    return _skip_header_lines(
        reader.text(path), F.col("_metadata.file_path").alias("file_name")
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name, line_no, line`` from text files or from a Parquet table of their lines.

    Line numbers are computed per input split, so no task has to process a whole file.
    """
    if _is_parquet(spark, path):
        return _read_line_table(spark, path)
    keys = ["file_name", "split"]
    lines_df = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split",
        "value AS line",
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("split")
    offsets_df = (
        lines_df.groupBy(*keys)
        .count()
        .select(
            *keys,
            (F.sum("count").over(cumulative_window) - F.col("count")).alias("offset"),
        )
    )
    return (
        lines_df.withColumn("read_order", F.monotonically_increasing_id())
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*keys).orderBy("read_order")),
        )
        .join(offsets_df, keys)
        .select(
            "file_name", (F.col("offset") + F.col("place")).alias("line_no"), "line"
        )
    )


def drop_headers(lines_df: DataFrame) -> DataFrame:
    """Drop the first line of each file from a DataFrame of numbered lines."""
    return lines_df.filter("line_no != 1")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add the typed fields and ``bad_cells``, the names of the null fields; skip blank lines."""
    line = F.col("line")
    # Valid fields never contain commas, so quoted text with a comma can be emptied before splitting.
    cleaned = F.regexp_replace(line, '"([^",]*+)"|"[^"]*+"', '"$1"')
    fields = F.split(
        F.when(line.contains('"'), cleaned).otherwise(line), ",", len(FIELD_SPECS) + 1
    )
    typed_columns = [
        _cast_field(
            F.get("cells", position), F.col("is_plain"), pattern, data_type
        ).alias(name)
        for position, (name, (pattern, data_type)) in enumerate(FIELD_SPECS.items())
    ]
    null_checks = ", ".join(f"if({name} IS NULL, '{name}', '')" for name in FIELD_SPECS)
    # The inline generator blocks predicate pushdown, so filters on fields don't reparse the line.
    return (
        lines_df.filter(F.trim(line) != "")
        .withColumns({"cells": fields, "is_plain": line.rlike(_PLAIN_LINE_PATTERN)})
        .select(*lines_df.columns, F.inline(F.array(F.struct(*typed_columns))))
        .withColumn("bad_cells", F.expr(f"array_remove(array({null_checks}), '')"))
    )


def valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the typed fields and source metadata of parsed lines with no null fields."""
    return parsed_df.filter(_is_complete()).drop("line", "bad_cells")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the source metadata, raw text and invalid field names of lines with null fields."""
    return parsed_df.filter(~_is_complete()).drop(*FIELD_SPECS)


def drop_valid_raw_text(parsed_df: DataFrame) -> DataFrame:
    """Null out everything but the typed fields on valid rows, to reduce the cached size."""
    raw_cols = [name for name in parsed_df.columns if name not in FIELD_SPECS]
    return parsed_df.withColumns(
        {name: F.when(~_is_complete(), F.col(name)) for name in raw_cols}
    )


def _skip_header_lines(text_df: DataFrame, *source_cols: Column) -> DataFrame:
    """Drop the first line of each text file, regardless of its content, without a shuffle.

    Spark's header option skips blank lines, so it would drop a data row if the first line is blank.
    """
    # Nonzero only in a file's first split, so a change to a new nonzero value marks a header.
    marker = F.expr(
        "if(_metadata.file_block_start = 0, xxhash64(_metadata.file_path) | 1, 0L)"
    )
    lines_df = text_df.select(
        *source_cols, F.col("value").alias("line"), marker.alias("opening")
    )

    def drop_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.zeros(1, np.int64)
        for batch in batches:
            marks = np.append(marks[-1], batch["opening"])
            yield batch.drop_columns("opening").filter(
                (marks[1:] == 0) | (marks[1:] == marks[:-1])
            )

    return lines_df.mapInArrow(drop_first_lines, lines_df.drop("opening").schema)


def _is_complete() -> Column:
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in FIELD_SPECS))


def _is_parquet(spark: SparkSession, path: str) -> bool:
    if path.rstrip("/").endswith(".parquet"):
        return True
    return any(map(AtomicFolder(spark, path).has, ("*.parquet", "*/*.parquet")))


def _read_line_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["sales_csv_lines"]).parquet(path).drop("line_id")


def _cast_field(
    field: Column, is_plain: Column, pattern: str, data_type: str
) -> Column:
    matches_format = field.rlike(rf'\A("?){pattern}\1\z')
    unquoted = F.replace(field, F.lit('"'))
    return F.when(is_plain, field).when(matches_format, unquoted).try_cast(data_type)
