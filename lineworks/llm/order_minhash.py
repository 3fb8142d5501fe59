"""Order MinHash sketches of texts (Marçais et al., 2019).

A text's k-mers are its k-word shingles, each labelled with its number of prior occurrences. A signature selects the
few lowest-ranked k-mers under a random permutation and hashes them in text order. Two texts share a signature only
if they contain those k-mers in the same order, so signatures are sensitive to edit similarity.

Every occurrence of a k-mer is sketched and aligned. Texts must also share half of their distinct k-mers. Otherwise
two unrelated texts would be flagged as duplicates just because both repeat the same word a thousand times.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from lineworks.llm.alignment import EPSILON, are_sequences_similar
from lineworks.llm.tasks import to_struct_array
from lineworks.llm.words import (
    Words,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    window_hashes,
)

SKETCH_SCHEMA = (
    "digest binary, size struct<total: long, distinct: long>, signatures array<long>, "
    "parity struct<firsts: array<long>, repeats: array<long>>"
)
LABELLED_KMERS_TYPE = "array<struct<kmer: long, is_first: boolean>>"

_LOW_BITS_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class OrderMinHash:
    """Computes Order MinHash sketches and verifies the similarity of text pairs.

    With the defaults, two texts at the threshold share a signature with probability `1 - (1 - 0.8**4)**20 > 0.9999`.
    The probability is lower if they start at different positions in a repeated passage, which reorders some labels.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    signatures: int = 20
    minima: int = 4

    @property
    def distinct_threshold(self) -> float:
        """The minimum Jaccard similarity of the distinct k-mers.

        The threshold is lenient because a repetitive text has few distinct k-mers, and each edited word adds k more.
        """
        return min(self.threshold, 0.5)

    def kmers(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated k-mer hashes of all texts, and the offset of each text.

        A text shorter than k words is padded to a single k-mer.
        """
        words = Words(texts, lower=True)
        offsets = sizes_to_offsets(np.maximum(words.counts, self.shingle_words))
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
        sizes = np.diff(offsets) - self.shingle_words + 1
        return window_hashes(padded, self.shingle_words)[
            concat_ranges(offsets[:-1], sizes)
        ], sizes_to_offsets(sizes)

    def labelled_kmers(self, texts: pa.Array) -> pa.Array:
        """Return each text's k-mers as `LABELLED_KMERS_TYPE`. First occurrences represent its distinct k-mers."""
        kmers, offsets = self.kmers(texts)
        labelled, is_first = _label_kmers(kmers, offsets)
        occurrences = to_struct_array(kmer=labelled.view(np.int64), is_first=is_first)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), occurrences)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Build a `SKETCH_SCHEMA` struct per text: k-mer digest, k-mer counts, signatures and parity bitmaps."""
        kmers, offsets = self.kmers(texts)
        labelled, is_first = _label_kmers(kmers, offsets)
        distinct_offsets = sizes_to_offsets(is_first)[offsets]
        seeds = mix64(np.arange(self.signatures)) | np.uint64(1)
        signatures = np.column_stack(
            [self._signature(labelled, offsets, seed) for seed in seeds]
        )
        return to_struct_array(
            digest=pa.array(
                [
                    xxhash.xxh3_128_digest(kmers[low:high])
                    for low, high in pairwise(offsets)
                ],
                pa.binary(),
            ),
            size=to_struct_array(
                total=np.diff(offsets), distinct=np.diff(distinct_offsets)
            ),
            signatures=_to_list_array(
                signatures.ravel(), np.arange(len(offsets)) * self.signatures
            ),
            parity=to_struct_array(
                firsts=_build_parity_bitmaps(labelled[is_first], distinct_offsets),
                repeats=_build_parity_bitmaps(
                    labelled[~is_first], offsets - distinct_offsets
                ),
            ),
        )

    def alike(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        """Return whether each pair of texts meets both the k-mer alignment and Jaccard thresholds.

        The Jaccard check rejects pairs that align only on repeated filler.
        """
        kmers_by_side = (
            np.split(kmers, offsets[1:-1])
            for kmers, offsets in map(self.kmers, (left_texts, right_texts))
        )
        is_similar = [
            _meets_jaccard_threshold(left, right, self.distinct_threshold)
            and are_sequences_similar(left, right, self.threshold)
            for left, right in zip(*kmers_by_side)
        ]
        return pa.array(is_similar, pa.bool_())

    def _signature(
        self, labelled: np.ndarray, offsets: np.ndarray, seed: np.uint64
    ) -> np.ndarray:
        # Pack the position into the low bits of each rank, so the minimum also gives the argmin.
        positions = np.arange(len(labelled), dtype=np.uint64)
        ranks = (labelled * seed) & ~_LOW_BITS_MASK | positions
        min_positions = []
        for _ in range(self.minima):
            min_positions.append(
                np.minimum.reduceat(ranks, offsets[:-1]) & _LOW_BITS_MASK
            )
            ranks[min_positions[-1]] |= ~_LOW_BITS_MASK
        signature = np.full(len(offsets) - 1, seed)
        for kmer_indices in np.sort(min_positions, axis=0):
            signature = mix64(signature ^ labelled[kmer_indices])
        return signature


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.view(np.int64))


def _meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> bool:
    """Return whether the Jaccard similarity of the distinct k-mers is at least `threshold`."""
    n_left, n_right, n_union = (
        len(pa.array(kmers).unique()) for kmers in (left, right, np.append(left, right))
    )
    return n_left + n_right - n_union >= threshold * n_union - EPSILON


def _label_kmers(
    kmers: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each k-mer hashed with its occurrence index, and a mask of first occurrences within each text."""
    prior_counts = _count_prior_occurrences(kmers, np.diff(offsets))
    return mix64(kmers + prior_counts), prior_counts == 0


def _count_prior_occurrences(kmers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the prior occurrences of each k-mer within its text."""
    salted_kmers = kmers ^ np.repeat(mix64(np.arange(len(sizes))), sizes)
    order = np.argsort(salted_kmers, kind="stable")
    positions = np.arange(len(kmers), dtype=np.uint64)
    is_first = np.append(True, np.diff(salted_kmers[order]) != 0)
    prior_counts = np.empty_like(positions)
    prior_counts[order] = positions - np.maximum.accumulate(positions * is_first)
    return prior_counts


def _build_parity_bitmaps(labelled: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a bitmap per text in which each labelled k-mer toggles one bit.

    The bitmap size is a power of two greater than twice the k-mer count. Shared k-mers cancel out, so the Hamming
    distance between two bitmaps is a lower bound on the number of k-mers in which the texts differ.
    """
    sizes = np.diff(offsets)
    n_bits = 2 ** np.maximum(np.frexp(2 * sizes)[1].astype(np.int64), 6)
    bit_offsets = sizes_to_offsets(n_bits)
    bit_indices = np.repeat(bit_offsets[:-1], sizes) + (
        labelled.view(np.int64) & np.repeat(n_bits - 1, sizes)
    )
    is_set = (np.bincount(bit_indices, minlength=bit_offsets[-1]) & 1).astype(bool)
    return _to_list_array(np.packbits(is_set, bitorder="little"), bit_offsets // 64)
