"""Word-level FM-index for one shard of texts (Ferragina and Manzini, 2000).

Instead of the texts or their suffix array, the index stores two wavelet trees: one over the Burrows-Wheeler
transform, for backward search, and one over the document array, which maps each suffix to its document. All
operations are vectorised and advance many searches at each step.
"""

import numpy as np

from tiffin.llm.arrays import lengths_to_offsets, offsets_to_parent_indices
from tiffin.llm.suffix_array import append_separators, sort_suffixes

# Number of searches per batch, chosen so that their state fits in the CPU cache.
_SEARCH_BATCH_SIZE = 1 << 14


class _BitVector:
    """A bit vector packed into 64-bit words, with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros(len(bits) // 64 * 8 + 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self.words = packed.view("<u8")
        self.ones_before = lengths_to_offsets(np.bitwise_count(self.words)).astype(
            np.int32
        )
        self.zeros = len(bits) - int(self.ones_before[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        low_bit_mask = ((1 << (positions & 63)) - 1).view(np.uint64)
        return self.ones_before.take(word_indices) + np.bitwise_count(
            self.words.take(word_indices) & low_bit_mask
        )

    def follow(
        self, positions: np.ndarray, ranks: np.ndarray, bits: np.ndarray
    ) -> np.ndarray:
        """Map positions with the given ranks to the next level, in the partition selected by ``bits``."""
        return np.where(bits, ranks + self.zeros, positions - ranks)


class WaveletTree:
    """A wavelet tree over small integers, in pointerless matrix layout with one bit vector per level."""

    def __init__(self, values: np.ndarray, max_value: int):
        self.levels = []
        for shift in reversed(range(int(max_value).bit_length())):
            bits = (values & (1 << shift)) != 0
            self.levels.append((1 << shift, _BitVector(bits)))
            values = np.concatenate([values.compress(~bits), values.compress(bits)])

    def descend(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each value's occurrence count before its position, plus the offset of its leaf."""
        for bit_mask, level in self.levels:
            positions = level.follow(
                positions, level.rank(positions), (values & bit_mask) != 0
            )
        return positions

    def any_below(self, bounds: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        """Return whether each range ``[ranges[0], ranges[1])`` contains a value below its bound."""
        found = np.zeros(len(bounds), bool)
        for bit_mask, level in self.levels:
            bits = (bounds & bit_mask) != 0
            ranks = level.rank(ranges)
            found |= bits & (ranges[1] - ranges[0] > ranks[1] - ranks[0])
            ranges = level.follow(ranges, ranks, bits)
        return found


class FmIndex:
    """An FM-index over texts given as word codes and offsets, each with its source document id."""

    def __init__(
        self,
        codes: np.ndarray,
        offsets: np.ndarray,
        doc_ids: np.ndarray,
        vocabulary_size: int,
    ):
        symbols, offsets = append_separators(codes + 1, offsets)
        suffixes = sort_suffixes(symbols)
        self.size = len(symbols)
        self.transform = WaveletTree(symbols[suffixes - 1], vocabulary_size)

        alphabet = np.arange(vocabulary_size + 1)
        bucket_starts = lengths_to_offsets(
            np.bincount(symbols, minlength=len(alphabet))
        )[:-1]
        self.leaf_to_suffix = bucket_starts - self.transform.descend(
            alphabet, np.zeros_like(alphabet)
        )

        self.doc_ids, doc_ranks = np.unique(doc_ids, return_inverse=True)
        self.documents = WaveletTree(
            doc_ranks.astype(np.int32)[offsets_to_parent_indices(offsets)[suffixes]],
            len(self.doc_ids),
        )

    def matching_statistics(
        self,
        codes: np.ndarray,
        offsets: np.ndarray,
        doc_ids: np.ndarray,
        threshold: int,
    ) -> np.ndarray:
        """Return the length of the longest match ending at each word of the query texts.

        Only indexed texts with a smaller document id than the query text can match. Lengths below
        ``threshold`` are returned as 0.
        """
        text_indices = offsets_to_parent_indices(offsets)
        max_lengths = np.arange(len(codes)) - offsets[text_indices] + 1
        doc_bounds = np.searchsorted(self.doc_ids, doc_ids)[text_indices]
        lengths = np.zeros(len(codes), np.int64)

        def search_in_batches(ends: np.ndarray) -> None:
            for start in range(0, len(ends), _SEARCH_BATCH_SIZE):
                batch = ends[start : start + _SEARCH_BATCH_SIZE]
                lengths[batch] = self._search_backward(
                    codes, batch, max_lengths[batch], doc_bounds[batch]
                )

        # If an entire text matches, so do all of its prefixes, so a single search covers all of its words.
        last_positions = offsets[1:][np.diff(offsets) >= threshold] - 1
        search_in_batches(last_positions)
        is_full_match = np.zeros(len(doc_ids), bool)
        is_full_match[text_indices[last_positions]] = (
            lengths[last_positions] == max_lengths[last_positions]
        )
        needs_search = (max_lengths >= threshold) & ~is_full_match[text_indices]
        needs_search[last_positions] = False
        search_in_batches(np.flatnonzero(needs_search))

        lengths = np.where(is_full_match[text_indices], max_lengths, lengths)
        return lengths * (lengths >= threshold)

    def _search_backward(
        self,
        codes: np.ndarray,
        ends: np.ndarray,
        max_lengths: np.ndarray,
        doc_bounds: np.ndarray,
    ) -> np.ndarray:
        """Extend a match backward from each end position while it occurs in a document with a smaller id."""
        lengths = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        depth = 0
        ranges = np.stack([np.zeros_like(active), np.full_like(active, self.size)])
        while len(active):
            symbols = codes[ends[active] - depth] + 1
            ranges = (
                self.transform.descend(symbols, ranges) + self.leaf_to_suffix[symbols]
            )
            matched = self.documents.any_below(doc_bounds[active], ranges)
            depth += 1
            lengths[active[matched]] = depth
            can_extend = matched & (max_lengths[active] > depth)
            active = active[can_extend]
            ranges = ranges.compress(can_extend, axis=1)
        return lengths
