"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes the session, the previous stage's output, and the data directory. All but the last
return the ``documents`` schema. Stages that run Python UDFs lower the session's Arrow batch size
limit.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.bpe import encode_and_verify
from shelfcast.llm.exact_dedup import drop_exact_duplicates
from shelfcast.llm.language_id import fit_language_model, identify_languages
from shelfcast.llm.mixing import mix_sources
from shelfcast.llm.simhash import drop_near_duplicates
from shelfcast.llm.tables import RECIPE, read_text_table, load_standard_vocabulary
from shelfcast.session import configured, get_session
from shelfcast.sources.storage import save_parquet, new_scratch_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.2
# Fraction of the cleaned tokens to sample. The remainder is headroom for meeting the mix weights.
MIX_SHARE = 0.8
# Several copies of each batch of texts and token ids are held outside the executor's heap.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that match none of the corpus's labelled languages.

    Texts that are null, empty or contain no letters score 0 and are dropped. All rows are dropped
    if no document has a ``lang``. A null ``lang`` is filled with the predicted language. Duplicate
    rows are preserved. Texts are not truncated, extra columns are dropped, and empty input gives
    empty output.
    """
    _use_small_batches(spark)
    scored_df = identify_languages(docs.select(COLUMNS), fit_language_model(docs))
    accepted_df = scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    return accepted_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        COLUMNS
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the largest id.

    Null ids sort lowest and null text is treated as empty. Identical rows collapse to one. Texts
    are not truncated, extra columns are dropped, and empty input gives empty output.
    """
    return drop_exact_duplicates(docs.select(COLUMNS))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id (nulls last) in each cluster.

    Texts with no words, including nulls, are duplicates of one another. Identical rows collapse to
    one. Texts are not truncated, extra columns are dropped, and empty input gives empty output.
    """
    _use_small_batches(spark)
    return drop_near_duplicates(docs.select(COLUMNS), shingle_words=3, max_distance=3)


def mix_to_recipe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix from a single epoch to avoid reintroducing duplicates.

    A null language or source falls into the recipe's catch-all group. Texts with no words are never
    sampled, and duplicate rows are sampled together. Texts are not truncated, extra columns are
    dropped, and empty input gives empty output.
    """
    return mix_sources(docs.select(COLUMNS), RECIPE, budget_share=MIX_SHARE).select(
        COLUMNS
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ids and flag whether they decode losslessly.

    Null text yields no tokens, and duplicate rows are preserved. Texts are not truncated, extra
    columns are dropped, and empty input gives empty output.
    """
    _use_small_batches(spark)
    encoded_df = encode_and_verify(docs.select(COLUMNS), load_standard_vocabulary())
    is_lossless = F.col("decoded_sha256") == F.sha2(F.coalesce("text", F.lit("")), 256)
    new_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "lossless": is_lossless,
    }
    return encoded_df.withColumns(new_columns).drop("text")


def _use_small_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size limit.

    The setting is not restored, because Spark only reads it when the stage's result is written.
    """
    for key, value in SMALL_BATCH_CONF.items():
        spark.conf.set(key, value)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_near_copies),
    ("source_mixing", mix_to_recipe),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes to a new subdirectory of ``output_dir``, which defaults to shared scratch
    storage. The session configuration is restored afterwards.
    """
    docs = read_text_table(spark, sf_dir, "documents")
    base_path = output_dir or new_scratch_path(spark, "corpus")
    with configured(spark, SMALL_BATCH_CONF):
        for name, stage in STAGES:
            docs = save_parquet(stage(spark, docs, sf_dir), f"{base_path}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenised mix."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="gets a Parquet table for each stage")
    arguments = parser.parse_args()
    run(
        get_session("shelfcast corpus pipeline"),
        arguments.data_dir,
        arguments.output_dir,
    )
