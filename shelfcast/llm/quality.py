"""Quality filtering using heuristic counts and a likelihood ratio between trusted and raw text.

The ratio follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023),
with a threshold in place of resampling. Implemented entirely with built-in SQL functions.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.columns import (
    WORD_PATTERN,
    with_struct_fields,
    array_literal,
    let,
    text_or_empty,
    map_sliding_windows,
    words,
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_NGRAM_SIZE = 3


def fit_log_ratios(
    trusted_docs: DataFrame,
    raw_docs: DataFrame,
    n_buckets: int = 1 << 16,
    smoothing: float = 10.0,
) -> list[float]:
    """Compute the trusted-to-raw log frequency ratio for each hashed unigram and bigram bucket.

    Counts the full ``text`` of every row in both inputs, including duplicates. Partial aggregation
    limits each task's shuffle output to ``n_buckets`` rows. Raw counts are scaled to the size of
    the trusted corpus and ``smoothing`` is added to both, so documents are not penalized for
    n-grams that are simply too rare to appear in it. Without trusted text, all ratios are 0.
    """
    texts = trusted_docs.select("text", F.lit(True).alias("trusted")).unionByName(
        raw_docs.select("text", F.lit(False).alias("trusted"))
    )
    # Explode before hashing: row expressions use codegen, while array lambdas are interpreted.
    next_words = F.slice("word", 2, F.size("word")).alias("following")
    bigram_hash = F.when(
        F.col("following").isNotNull(), F.xxhash64("word", "following")
    )
    counts = (
        texts.select("trusted", words(text_or_empty()).alias("word"))
        .select("trusted", F.inline(F.arrays_zip("word", next_words)))
        .select(
            "trusted", F.explode(F.array(F.xxhash64("word"), bigram_hash)).alias("gram")
        )
        .filter(F.col("gram").isNotNull())
        .groupBy(F.pmod("gram", F.lit(n_buckets)))
        .agg(F.count_if("trusted"), F.count_if(~F.col("trusted")))
    )
    rows = counts.collect()
    scale = sum(row[1] for row in rows) / max(sum(row[2] for row in rows), 1)
    ratios = [0.0] * n_buckets
    for bucket, n_trusted, n_raw in rows:
        ratios[bucket] = round(
            math.log((n_trusted + smoothing) / (scale * n_raw + smoothing)), 6
        )
    return ratios


def score_quality(
    docs: DataFrame,
    log_ratios: Sequence[float],
    min_log_ratio: float = -0.12,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add quality metrics, a score and filter flags to every row, without a shuffle.

    - ``n_words`` and ``word_chars``: word count and total number of characters in words.
    - ``n_symbols``: number of ``#*$%&|<>`` characters.
    - ``n_dup_lines``: number of lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a trigram that occurs more than once.
    - ``log_ratio``: mean of ``log_ratios`` over the text's unigrams and bigrams.
    - ``base_failed``: under ``min_words`` words, or over ``max_repeat_percent`` of them repeated.
    - ``kept``: not ``base_failed``, and ``log_ratio`` is at least ``min_log_ratio``. Text equally
      likely under both models scores 0; the default threshold leaves a margin for rare words.

    Results depend only on the full text, so identical texts get identical results. Null or empty
    text has no words, scores 0 and fails. Empty input produces empty output. Existing columns are
    preserved unless an output column has the same name.
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_metrics(tokens: Column) -> Column:
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(tokens),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            _mean_log_ratio(tokens, log_ratios).alias("log_ratio"),
        )

    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    return (
        with_struct_fields(docs, let(words(text), compute_metrics))
        .withColumn("base_failed", (F.col("n_words") < min_words) | is_repetitive)
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("log_ratio") >= min_log_ratio)
        )
    )


def _hash_ngram_buckets(tokens: Column, n_buckets: int) -> Column:
    def to_bucket(*ngram: Column) -> Column:
        return F.pmod(F.xxhash64(*ngram), F.lit(n_buckets))

    unigram_buckets = F.transform(tokens, lambda word: to_bucket(word))
    return F.concat(
        unigram_buckets,
        map_sliding_windows(tokens, 2, lambda bigram, _: to_bucket(*bigram)),
    )


def _mean_log_ratio(tokens: Column, log_ratios: Sequence[float]) -> Column:
    ratio_lookup = array_literal(log_ratios, "array<double>")
    buckets = _hash_ngram_buckets(tokens, len(log_ratios))
    total = F.aggregate(
        buckets, F.lit(0.0), lambda acc, bucket: acc + ratio_lookup[bucket]
    )
    return total / F.greatest(2 * F.size(tokens) - 1, F.lit(1))


def _count_repeated_words(tokens: Column) -> Column:
    """Count words covered by repeated n-grams, sorting to avoid quadratic work on long texts.

    N-grams are first sorted as packed integers, with a hash in the high bits and the start index in
    the low bits. Only those sharing a hash are then sorted by text to rule out collisions.
    """

    def pack_ngram(ngram: list[Column], start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*ngram), 32) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        ngram = F.concat_ws(
            " ", *(tokens[start + n] for n in range(_REPEAT_NGRAM_SIZE))
        )
        return F.struct(ngram.alias("gram"), start.alias("start"))

    candidates = _filter_duplicates_by_key(
        map_sliding_windows(tokens, _REPEAT_NGRAM_SIZE, pack_ngram),
        lambda x: F.shiftright(x, 32),
    )
    starts = _filter_duplicates_by_key(
        F.transform(candidates, unpack_ngram), lambda x: x["gram"]
    )["start"]
    positions = F.transform(
        starts, lambda start: F.array(*(start + n for n in range(_REPEAT_NGRAM_SIZE)))
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return items whose ``key`` occurs more than once. ``key`` must be their leading sort key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_item = F.get(sorted_items, index - 1)
            next_item = F.get(sorted_items, index + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), keep_duplicates)
