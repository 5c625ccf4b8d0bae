"""Helpers and small document datasets for tests. All text is synthetic."""

import random
import re

import duckdb
import pandas as pd
from pyspark.sql import functions as F

from shelfcast.llm.tables import SCHEMAS
from shelfcast.sources.tables import table_path
from tests.support import create_df, to_pandas

DOCUMENTS_SCHEMA = "doc_id bigint, text string"


def generate_text(
    seed: int, n_words: int, syllables: str = "ba ko mi tu re sa lo ni pe du"
) -> str:
    """Generate text from random words of one to three syllables; short words tend to repeat."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n_words)
    )


EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\n\r\x0b\x0c"),
    (903, "one"),
    (904, "Ünï\u00a0cödé İSTANBUL ΣΑΣ 漢字 🙂 a\x1fb\u2028c \x00 end"),
    (905, "twice listed row with some words"),
    (905, "twice listed row with some words"),
    (906, "one id"),
    (906, "with two different texts"),
    (None, "a text without an id"),
    (None, None),
    (-(2**63), "the least id there is"),
    (907, generate_text(907, 60_000)),
]


def create_documents_df(spark, rows):
    return create_df(spark, rows, DOCUMENTS_SCHEMA).repartition(3)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_extra_columns(df, *names: str):
    """Add the named columns, plus one whose name needs quoting, all set to "extra"."""
    return df.withColumns({name: F.lit("extra") for name in (*names, "odd.na`me")})


def normalize_rows(rows) -> list[str]:
    """Convert rows to sorted strings for order-independent, null-safe comparison."""
    return sorted(repr(tuple(row)) for row in rows)


def run_text_sql(data_dir: str, sql: str) -> pd.DataFrame:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return to_pandas(connection.sql(sql).to_arrow_table())
