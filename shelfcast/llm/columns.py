"""Column expressions shared by the text operators. None of them runs Python on executors."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# In Spark regular expressions, whitespace means the space character and ASCII codes 9 to 13.
WORD_PATTERN = r"\S+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Return a non-null key that sorts by ``doc_id``, nulls last.

    A hash of the text breaks ties between rows with the same id.
    """
    return F.struct(
        F.isnull("doc_id").alias("anonymous"),
        F.coalesce("doc_id", F.lit(0)).alias("id"),
        F.xxhash64("text").alias("content"),
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression inside a lambda for every array element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def map_sliding_windows(
    items: Column, width: int, func: Callable[[list[Column], Column], Column]
) -> Column:
    """Apply ``func(elements, start)`` to each sliding window of ``width`` items.

    Bind ``items`` with ``let`` to avoid re-evaluating it for every window.
    """
    first_items = F.slice(items, 1, F.greatest(F.size(items) - (width - 1), F.lit(0)))
    return F.transform(
        first_items,
        lambda first, i: func([first, *(items[i + n] for n in range(1, width))], i),
    )


def array_literal(value: Sequence, data_type: str) -> Column:
    """Build a large array literal, sent to Spark as one JSON string the optimiser parses once."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def literal_table(spark: SparkSession, rows: Sequence[dict], schema: str) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan."""
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(
        F.inline(array_literal(rows, f"array<struct<{schema}>>"))
    )


def with_struct_fields(df: DataFrame, result: Column) -> DataFrame:
    """Add the fields of the ``result`` struct as columns, overwriting any with the same name."""
    tmp_col = "_" * (max(map(len, df.columns)) + 1)
    # The generator blocks predicate pushdown, so filtering on a field won't recompute ``result``.
    nested_df = df.select("*", F.explode(F.array(result)).alias(tmp_col))
    fields = nested_df.schema[tmp_col].dataType.names
    return nested_df.withColumns({name: F.col(tmp_col)[name] for name in fields}).drop(
        tmp_col
    )


def flatten_row_and_result(df: DataFrame, result: Column) -> DataFrame:
    """Flatten the ``row`` struct, then ``result``, whose fields take precedence on name conflicts.

    Operators nest the caller's columns in ``row`` to avoid collisions with their own columns.
    """
    nested_df = df.select("row", F.explode(F.array(result)).alias("result"))
    new_cols = nested_df.schema["result"].dataType.names
    row_cols = [
        col
        for col in nested_df.schema["row"].dataType.names
        if col.lower() not in new_cols
    ]
    return nested_df.select(
        *(F.col("row")[col].alias(col) for col in row_cols), "result.*"
    )
