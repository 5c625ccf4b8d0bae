"""Fuzzy term matching that runs each word's Levenshtein automaton over a trie of terms."""

import re
from collections.abc import Iterator, Sequence
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.batches import code_points, concat_values, expand_ranges

MAX_EDITS = 2
# The automaton for an n-letter word has n + 1 states, which must fit in 32 bits.
_MAX_WORD_LENGTH = 31
# A word visits each trie node at most once, so this bounds the memory used by a search.
_VISIT_BATCH_SIZE = 1 << 20

# Maps leetspeak digits and symbols to the letters they replace.
_LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
_LEET_PATTERN = f"[{''.join(_LEET_SUBSTITUTIONS)}]"
_OBFUSCATION_PATTERN = "|".join(
    [
        f"[a-z]{_LEET_PATTERN}",
        f"{_LEET_PATTERN}[a-z]",
        *(3 * letter for letter in ascii_lowercase),
    ]
)
_REPEATED_LETTER_PATTERN = re.compile(r"([a-z])\1{2,}+")


def default_max_edits(term: str) -> int:
    """Return the default edit distance limit: 0 below five letters, 1 from five, 2 from eight."""
    return (len(term) >= 5) + (len(term) >= 8)


class Lexicon:
    """Terms with per-term edit distance limits. Terms over 29 letters allow no edits."""

    def __init__(self, terms: Sequence[str], edits: Sequence[int]):
        self.terms = pa.array(terms, pa.string())
        self._edits = np.array(edits, np.int8)
        fuzzy_terms = {
            term: term_id
            for term_id, term in enumerate(terms)
            if edits[term_id] and len(term) + MAX_EDITS <= _MAX_WORD_LENGTH
        }
        # Each prefix is a trie node. Breadth-first order keeps a node's children contiguous.
        prefixes = {term[: end + 1] for term in fuzzy_terms for end in range(len(term))}
        prefixes = ["", *sorted(prefixes, key=lambda prefix: (len(prefix), prefix))]
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        parents = [node_ids[prefix[:-1]] for prefix in prefixes[1:]]
        self._first_child = np.searchsorted(parents, np.arange(len(prefixes) + 1)) + 1
        last_letters = [0, *(ord(prefix[-1]) for prefix in prefixes[1:])]
        self._alphabet, self._letter = np.unique(last_letters, return_inverse=True)
        self._term = np.array([fuzzy_terms.get(prefix, -1) for prefix in prefixes])
        # Per word length and node: the highest edit limit of any candidate term in the subtree, or -1.
        self._slack = np.full((_MAX_WORD_LENGTH + 1, len(prefixes)), -1, np.int8)
        for term, term_id in fuzzy_terms.items():
            lengths = slice(
                max(len(term) - edits[term_id], 1), len(term) + edits[term_id] + 1
            )
            path = [node_ids[term[:end]] for end in range(len(term) + 1)]
            self._slack[lengths, path] = np.maximum(
                self._slack[lengths, path], edits[term_id]
            )

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and edit distance of the closest matching term for each word.

        The index is -1 if no term matches within its edit limit. Ties go to the first term.
        """
        stride = len(self.terms) + 1
        no_match = (MAX_EDITS + 1) * stride
        best = (
            pc.index_in(words, self.terms)
            .fill_null(no_match)
            .to_numpy()
            .astype(np.int64)
        )
        lengths = pc.utf8_length(words).to_numpy()
        batch_size = max(_VISIT_BATCH_SIZE // len(self._term), 1)
        for length in np.flatnonzero(self._slack[:, 0] >= 0):
            same_length_idx = np.flatnonzero(lengths == length)
            char_matrix = code_points(
                concat_values(words.take(same_length_idx))
            ).reshape(-1, length)
            for start in range(0, len(same_length_idx), batch_size):
                for word_idx, term_ids, edits in self._walk(
                    char_matrix[start : start + batch_size]
                ):
                    np.minimum.at(
                        best,
                        same_length_idx[start + word_idx],
                        edits * stride + term_ids,
                    )
        return np.where(best == no_match, -1, best % stride), best // stride

    def match_disguised(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Run ``match``, then deobfuscate and retry the unmatched words.

        Leetspeak is mapped to letters, and runs of three or more identical letters are collapsed to
        one or two. Together these count as one edit, which is allowed for every term. Plain numbers
        are never treated as obfuscated.
        """
        term_ids, edits = self.match(words)
        is_obfuscated = pc.match_substring_regex(words, _OBFUSCATION_PATTERN).to_numpy(
            zero_copy_only=False
        )
        retry_idx = np.flatnonzero(is_obfuscated & (term_ids < 0))
        leet_table = str.maketrans(_LEET_SUBSTITUTIONS)
        decoded = [
            word.translate(leet_table) for word in words.take(retry_idx).to_pylist()
        ]
        edit_limits = np.append(np.maximum(self._edits, 1), 0)
        for replacement in (r"\1", r"\1\1"):
            normalised = pa.array(
                [_REPEATED_LETTER_PATTERN.sub(replacement, word) for word in decoded],
                pa.string(),
            )
            retry_terms, retry_edits = self.match(normalised)
            improved = (retry_edits < edit_limits[retry_terms]) & (
                retry_edits + 1 < edits[retry_idx]
            )
            term_ids[retry_idx[improved]], edits[retry_idx[improved]] = (
                retry_terms[improved],
                retry_edits[improved] + 1,
            )
        return term_ids, edits

    def _walk(
        self, words: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (word index, term index, edit distance) for a matrix of equal-length words.

        Bit ``i`` of ``states[e]`` is set if the current trie path is within ``e`` edits of the word's
        first ``i`` letters (Wu and Manber, 1992). Branches with no active state are pruned.
        """
        n_words, length = words.shape
        edit_limits = self._slack[length]
        state_mask = np.uint32((2 << length) - 1)
        letters = np.searchsorted(self._alphabet, words).clip(
            max=len(self._alphabet) - 1
        )
        letters[self._alphabet[letters] != words] = 0
        word_idx = np.arange(n_words)
        nodes = np.zeros(n_words, np.int64)
        letter_masks = np.zeros((n_words, len(self._alphabet)), np.uint32)
        for position in range(length):
            letter_masks[word_idx, letters[:, position]] |= np.uint32(2 << position)
        states = [
            np.full(n_words, (2 << edits) - 1, np.uint32)
            for edits in range(MAX_EDITS + 1)
        ]
        candidate_nodes = np.flatnonzero(edit_limits >= 0)
        child_offsets = np.searchsorted(candidate_nodes, self._first_child)

        while len(word_idx):
            parents, children = expand_ranges(
                child_offsets[nodes], child_offsets[nodes + 1]
            )
            word_idx = word_idx[parents]
            nodes = candidate_nodes[children]
            prev_states = [row[parents] for row in states]
            match_mask = letter_masks[word_idx, self._letter[nodes]]
            states = [prev_states[0] << 1 & match_mask]
            for lower_row, same_row in zip(prev_states, prev_states[1:]):
                states.append(
                    (
                        same_row << 1 & match_mask
                        | lower_row
                        | (lower_row | states[-1]) << 1
                    )
                    & state_mask
                )
            min_edits = sum((row == 0).view(np.int8) for row in states)
            active = np.flatnonzero(min_edits <= edit_limits[nodes])
            word_idx, nodes, states = (
                word_idx[active],
                nodes[active],
                [row[active] for row in states],
            )
            terminals = np.flatnonzero(self._term[nodes] >= 0)
            term_ids = self._term[nodes[terminals]]
            edits = sum(row[terminals] >> length == 0 for row in states)
            is_match = edits <= self._edits[term_ids]
            yield word_idx[terminals][is_match], term_ids[is_match], edits[is_match]
