"""Queries that run each text operator on its full input table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import bpe, chat
from shelfcast.llm.columns import literal_table
from shelfcast.llm.exact_dedup import DedupStream
from shelfcast.llm.language_id import fit_language_model, identify_languages
from shelfcast.llm.line_dedup import remove_repeated_lines
from shelfcast.llm.mixing import mix_sources
from shelfcast.llm.quality import fit_log_ratios, score_quality
from shelfcast.llm.simhash import group_near_duplicates
from shelfcast.llm.tables import (
    BLOCKED_DOMAINS,
    RECIPE,
    URL_RULES,
    read_text_table,
    load_standard_vocabulary,
)
from shelfcast.llm.toxicity import score_toxicity
from shelfcast.llm.toxicity_fit import fit_toxicity
from shelfcast.llm.url_filter import classify_urls
from shelfcast.operators.skew import broadcast_if_small
from shelfcast.sources.storage import new_scratch_path
from shelfcast.sources.tables import table_path

_MAX_BROADCAST_IDS = 1_000_000


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any three-line spans that occur earlier in the corpus."""
    cleaned = remove_repeated_lines(_read_texts(spark, data_dir))
    return cleaned.select(
        "doc_id", "text", "n_lines", "n_removed_lines", "removed_spans"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the retained id and size of its exact-duplicate group."""
    stream = DedupStream(
        spark, table_path(data_dir, "documents"), new_scratch_path(spark, "dedup")
    )
    stream.catch_up()
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return stream.verdicts().select("doc_id", "keep_id", "group_size", "kept", digest)


EXACT_DEDUP_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and filter flags, using documents labelled good as trusted text."""
    docs = _read_texts(spark, data_dir)
    trusted_ids = (
        read_text_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )
    trusted_docs = docs.join(
        broadcast_if_small(trusted_ids, _MAX_BROADCAST_IDS), "doc_id", "semi"
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored = score_quality(docs, fit_log_ratios(trusted_docs, docs))
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "log_ratio")


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a training mix the size of the corpus, using each document at most twice."""
    sampled = mix_sources(
        read_text_table(spark, data_dir, "documents"), RECIPE, max_epochs=2
    )
    domain = F.col("leaf")[0].alias("domain")
    return sampled.select(
        "doc_id",
        "epoch",
        domain,
        "lang",
        "source",
        "n_tokens",
        "leaf_quota",
        "sort_key",
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = _read_texts(spark, data_dir)
    model = fit_toxicity(
        docs, read_text_table(spark, data_dir, "labels").filter(~held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out(), "score", "predicted", F.size("matches").alias("n_matches")
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per assistant turn in each conversation."""
    return chat.expand_replies(read_text_table(spark, data_dir, "conversations"))


def audit_examples(examples: DataFrame) -> DataFrame:
    """Parse formatted chat examples and compute checksums to reconcile with their conversations.

    Turns are parsed from a conversation's last example, and training targets from all its examples.
    """
    turns = F.when(F.col("is_last"), chat.parse_turns(F.col("text")))
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    replies = F.sort_array(F.collect_list(F.struct("example", "reply")))["reply"]
    return (
        examples.withColumns({"turns": turns, "reply": chat.extract_target_text()})
        .select(
            "conv_id",
            "example",
            "reply",
            F.array_size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.length("text").alias("n_chars"),
        )
        .groupBy("conv_id")
        .agg(
            F.max("n_turns").alias("n_turns"),
            F.max("turns_sha256").alias("turns_sha256"),
            F.sum(F.length("reply")).alias("loss_chars"),
            F.sha2(F.concat_ws("", replies), 256).alias("loss_sha256"),
            F.sum("n_chars").alias("formatted_chars"),
            F.count("*").alias("n_examples"),
        )
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using ``URL_RULES``, falling back to the domain blocklist."""
    pages = read_text_table(spark, data_dir, "pages").select("page_id", "url")
    blocklist = [{"domain": domain} for domain in BLOCKED_DOMAINS]
    classified = classify_urls(
        pages, literal_table(spark, blocklist, "domain string"), URL_RULES
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "listed")


URL_VERDICTS_SQL = rf"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)}),
parsed AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages),
judged AS (
    SELECT *,
           (SELECT arg_max(r, length(r.host || r.path)) FROM rules r
            WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)) AS best,
           regexp_matches(host, '(^|[.@])({"|".join(BLOCKED_DOMAINS).replace(".", "[.]")})'
                                || '\.?(:\d*)?$') AS listed
    FROM parsed p)
SELECT page_id, host, path, best.host || best.path AS rule,
       coalesce(best.verdict, if(listed, 'block', 'allow')) AS verdict, listed
FROM judged
"""


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    model = fit_language_model(
        read_text_table(spark, data_dir, "documents").filter(~held_out())
    )
    predictions = identify_languages(_read_texts(spark, data_dir), model)
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def byte_bpe(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    encoded = bpe.encode_and_verify(
        _read_texts(spark, data_dir), load_standard_vocabulary(tokenizer_dir)
    )
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "ids_sha256", "decoded_sha256")


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(
        _read_texts(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def held_out() -> Column:
    """Flag the 20% of documents held out from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0).alias("held_out")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "documents").select("doc_id", "text")
