"""The byte-pair encoding merge loop, vectorised across all pieces in a batch."""

import heapq
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.batches import concat_values, offsets

# Sentinel used both to pad rows of ids and as the rank of a pair that cannot be merged.
_NO_RANK = np.iinfo(np.int32).max
# Length buckets: the maximum piece length in each matrix, in bytes.
_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512)
# 2 ** 64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PairRankTable:
    """An open-addressing hash table mapping a pair of token ids to the merged token's rank."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._bits = (4 * len(pair_ranks) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_RANK, np.int32)
        for key, slot in zip(
            pair_ranks, self._slots(np.fromiter(pair_ranks, np.int64)).tolist()
        ):
            while self._keys[slot] >= 0:
                slot -= 1
            self._keys[slot], self._ranks[slot] = key, pair_ranks[key]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's rank. Linear probing runs backwards, so negative indices wrap."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._slots(keys)
        stored_keys = self._keys[slots]
        collisions = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(collisions):
            slots[collisions] -= 1
            stored_keys = self._keys[slots[collisions]]
            collisions = collisions[
                (stored_keys != keys[collisions]) & (stored_keys >= 0)
            ]
        return self._ranks[slots].reshape(left.shape)

    def as_dict(self) -> dict[int, int]:
        """Return the ranks keyed by ``left << 32 | right``, for single-pair lookups."""
        occupied = self._keys >= 0
        return dict(zip(self._keys[occupied].tolist(), self._ranks[occupied].tolist()))

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - self._bits)
        ).view(np.int64)


def merge_pieces(
    pieces: pa.BinaryArray, tokens: pa.BinaryArray, pairs: PairRankTable
) -> pa.ListArray:
    """Return each piece's ids, by direct lookup if it is in ``tokens`` or else by BPE merging."""
    piece_ids = pc.index_in(pieces, tokens).fill_null(_NO_RANK).to_numpy()
    lengths = pc.binary_length(pieces).to_numpy()
    bounds = offsets(lengths)
    ids = pairs.byte_ids[np.frombuffer(concat_values(pieces), np.uint8)]

    # Overwrite each piece's byte ids in place with its token ids, padding the unused positions.
    is_token = (piece_ids != _NO_RANK) & (lengths > 0)
    ids[np.repeat(is_token, lengths)] = _NO_RANK
    ids[bounds[:-1][is_token]] = piece_ids[is_token]
    for prev_width, width in pairwise((0, *_WIDTHS)):
        rows = np.flatnonzero(~is_token & (lengths > prev_width) & (lengths <= width))
        valid_mask = np.arange(width + 1) < lengths[rows, None]
        positions = (bounds[rows, None] + np.arange(width + 1))[valid_mask]
        matrix = np.full(valid_mask.shape, _NO_RANK, np.int32)
        matrix[valid_mask] = ids[positions]
        ids[positions] = _merge_rows(matrix, pairs)[valid_mask]
    if len(long_piece_idx := np.flatnonzero(~is_token & (lengths > _WIDTHS[-1]))):
        ranks = pairs.as_dict()
        for start, end in zip(bounds[long_piece_idx], bounds[long_piece_idx + 1]):
            ids[start:end] = _merge_long_piece(ids[start:end].tolist(), ranks)
    non_padding = ids != _NO_RANK
    return pa.ListArray.from_arrays(offsets(non_padding)[bounds], ids[non_padding])


def _merge_rows(ids: np.ndarray, pairs: PairRankTable) -> np.ndarray:
    """Repeatedly merge each row's leftmost lowest-rank pair. Every row must end in padding."""
    merged, ranks = np.full_like(ids, _NO_RANK), np.full_like(ids, _NO_RANK)
    ranks[:, :-1] = pairs.ranks(ids[:, :-1], ids[:, 1:])
    orig_idx = np.arange(len(ids))
    while len(orig_idx):
        pos = ranks.argmin(axis=1)
        best = ranks[np.arange(len(pos)), pos]
        active = best != _NO_RANK
        if not active.all():
            merged[orig_idx[~active], : ids.shape[1]] = ids[~active]
            orig_idx, ids, ranks, pos, best = (
                x[active] for x in (orig_idx, ids, ranks, pos, best)
            )
        prefix_mask = np.arange(ids.shape[1] - 1) <= pos[:, None]
        ids = np.where(prefix_mask, ids[:, :-1], ids[:, 1:])
        ranks = np.where(prefix_mask, ranks[:, :-1], ranks[:, 1:])
        rows = np.arange(len(pos))
        ids[rows, pos] = best
        ranks[rows, pos] = pairs.ranks(best, ids[rows, pos + 1])
        # When pos is 0, index -1 wraps to the last column, which is padding and never merges.
        ranks[rows, pos - 1] = pairs.ranks(ids[rows, pos - 1], best)
    return merged


def _merge_long_piece(ids: list[int], ranks: dict[int, int]) -> list[int]:
    """Merge a long piece using a heap, avoiding the quadratic cost of the matrix approach."""
    size = len(ids)
    ids.append(_NO_RANK)
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 2))

    def get_pair_rank(pos: int) -> int | None:
        return ranks.get(ids[pos] << 32 | ids[next_pos[pos]]) if pos >= 0 else None

    heap = sorted(
        (rank, pos) for pos in range(size) if (rank := get_pair_rank(pos)) is not None
    )
    while heap:
        rank, pos = heapq.heappop(heap)
        if rank == get_pair_rank(pos):
            ids[pos], ids[next_pos[pos]] = rank, _NO_RANK
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], pos):
                if (rank := get_pair_rank(changed_pos)) is not None:
                    heapq.heappush(heap, (rank, changed_pos))
    return ids[:size]
