"""Schemas, readers and production settings for the text tables in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.bpe import Vocabulary
from shelfcast.llm.mixing import OTHER, Domain
from shelfcast.llm.url_filter import Rule
from shelfcast.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_LANGUAGE_WEIGHTS = {"en": 50, "de": 16, "fr": 16, "es": 16, OTHER: 2}
RECIPE = {
    "web": Domain(
        45,
        _LANGUAGE_WEIGHTS,
        {"src0": 3} | {f"src{n}": 1 for n in range(1, 10)} | {OTHER: 1},
    ),
    "news": Domain(25, _LANGUAGE_WEIGHTS, {f"src{n}": 1 for n in range(10, 15)}),
    "books": Domain(
        30, _LANGUAGE_WEIGHTS, {"src15": 2} | {f"src{n}": 1 for n in range(16, 20)}
    ),
}

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
# Tracking, adult, gambling, drug and spam sites, under each top-level domain they use.
BLOCKED_DOMAINS = tuple(
    f"{site}.example.{tld}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
)


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level BPE vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary.read(os.path.join(vocab_dir, "byte_bpe_50k.tiktoken"))
