"""Byte-level byte-pair encoding (BPE), with merges vectorised across text pieces using numpy."""

import base64
import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import offsets, map_text_batches
from shelfcast.llm.bpe_merges import PairRankTable, merge_pieces
from shelfcast.llm.columns import with_struct_fields

# Pre-tokenisation pattern used by the common 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Vocabulary:
    """A BPE vocabulary and its pre-tokenisation pattern. Each token's rank is also its id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._pairs = PairRankTable(ranks)
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._pattern = regex.compile(pattern)

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a vocabulary from a local file with one base64 token and its rank per line.

        Tasks receive a serialised copy of the vocabulary.
        """
        with open(path, "rb") as file:
            entries = [line.split() for line in file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, merging each distinct piece in the batch only once."""
        pieces, counts = [], []
        for text in texts.to_pylist():
            matches = self._pattern.findall(text, concurrent=False)
            pieces += matches
            counts.append(len(matches))
        dict_array = pa.array(pieces, pa.string()).cast(pa.binary()).dictionary_encode()
        ids = merge_pieces(dict_array.dictionary, self._tokens, self._pairs).take(
            dict_array.indices
        )
        return pa.ListArray.from_arrays(ids.offsets.take(offsets(counts)), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to bytes, or null if it is null or contains a null or unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        bounds = offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(bounds, tokens, mask=ids.is_null()), b""
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenise the full ``text`` of each row into a ``token_ids`` column, without a shuffle.

    Special token strings are treated as ordinary text. Null or empty text yields no tokens. When
    pairs tie on rank, the leftmost merges first. Duplicate rows are preserved, and empty input
    gives empty output. Existing columns are kept unless an added column has the same name.
    """
    return docs.withColumn(
        "token_ids", map_text_batches(vocabulary.encode, "array<int>")
    )


def decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, which is null if any id is null or unknown.

    The column is binary because a token sequence may start or end inside a multi-byte character.
    """

    def decode_batch(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return docs.withColumn("decoded", F.arrow_udf(decode_batch, "binary")("token_ids"))


def encode_and_verify(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenise like ``encode``, then decode the ids in the same pass and add two checksums.

    ``ids_sha256`` hashes the ids as little-endian 32-bit integers, the training shard format.
    ``decoded_sha256`` hashes the decoded bytes, and matches the text's hash if the round trip is
    lossless.
    """

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        ids = vocabulary.encode(texts)
        flat_ids = ids.values.to_numpy().astype("<u4")
        packed_ids = (
            flat_ids[start:end] for start, end in pairwise(ids.offsets.to_numpy())
        )
        columns = [
            ids,
            _checksums(packed_ids),
            _checksums(vocabulary.decode(ids).to_pylist()),
        ]
        return pa.StructArray.from_arrays(
            columns, ["token_ids", "ids_sha256", "decoded_sha256"]
        )

    schema = "token_ids array<int>, ids_sha256 string, decoded_sha256 string"
    return with_struct_fields(docs, map_text_batches(round_trip_batch, schema))


def _checksums(values: Iterator[np.ndarray] | list[bytes]) -> pa.Array:
    return pa.array(
        [hashlib.sha256(value).hexdigest() for value in values], pa.string()
    )
