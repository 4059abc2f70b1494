"""Shingling, MinHash signatures and near-duplicate clustering within a bounded group of texts."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm.buffers import bytes_and_offsets, hash_spans, mix64, iter_text_slices

_SHINGLES_PER_BATCH = 1024
# How far a true match's signature agreement may fall below the threshold, in standard deviations.
_SIGNATURE_MARGIN = 5


def _sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    return np.fromiter(map(len, sets), np.int64)


def _count_known_shingles(known: np.ndarray, sets: Sequence[np.ndarray]) -> np.ndarray:
    """Count the shingles in each set that appear in the sorted ``known`` array."""
    if not len(known):
        return np.zeros(len(sets), np.int64)
    shingles = np.concatenate(sets)
    is_known = known.take(np.searchsorted(known, shingles), mode="clip") == shingles
    return np.diff(
        np.searchsorted(np.flatnonzero(is_known), np.cumsum(_sizes(sets))), prepend=0
    )


@dataclass(frozen=True)
class MinHash:
    """Match texts whose ``words``-word shingle sets have at least ``percent``% Jaccard similarity.

    With the default LSH bands, the false negative rate is 2 in 100,000 for a pair at exactly 75%
    similarity, and 1 in 8 million for a pair at 80%.
    """

    words: int = 5
    percent: int = 75
    bands: int = 40
    rows: int = 5
    seed: int = 0

    def _random(self, count: int, stream: int) -> np.ndarray:
        start = (self.seed << 32) + (stream << 24) + 1
        return mix64(np.arange(start, start + count, dtype=np.uint64))

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes.

        Words are split on ASCII whitespace, and only A to Z are lower-cased. A text with too few
        words yields one shingle containing all of them, and a text with no words yields an empty set.
        """
        multipliers = self._random(self.words, 0) | 1
        for text_slice in iter_text_slices(texts):
            data, offsets = bytes_and_offsets(pc.ascii_lower(text_slice))
            data = np.insert(data, offsets, 32)
            in_word = (data != 32) & ((data < 9) | (data > 13))
            boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
            word_hashes = hash_spans(data, boundaries[::2], boundaries[1::2])
            shingles = np.zeros(max(len(word_hashes) - self.words + 1, 0), np.uint64)
            for position, multiplier in enumerate(multipliers):
                shingles += (
                    word_hashes[position : position + len(shingles)] * multiplier
                )
            word_offsets = np.searchsorted(
                boundaries[::2], offsets + np.arange(len(offsets))
            )
            for start, end in pairwise(word_offsets.tolist()):
                if end - start >= self.words:
                    sorted_hashes = np.sort(shingles[start : end - self.words + 1])
                    yield sorted_hashes[
                        np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                    ]
                elif end > start:
                    yield (word_hashes[start:end] * multipliers[: end - start]).sum(
                        keepdims=True
                    )
                else:
                    yield np.empty(0, np.uint64)

    def signatures(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash signature using ``bands * rows`` 32-bit multiply-add hashes."""
        num_hashes = self.bands * self.rows
        multipliers = self._random(num_hashes, 1).astype(np.uint32) | 1
        increments = self._random(num_hashes, 2).astype(np.uint32)
        signatures = np.full(
            (len(sets), num_hashes), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, shingles in zip(signatures, sets):
            keys = (shingles >> 32).astype(np.uint32)
            for start in range(0, len(keys), _SHINGLES_PER_BATCH):
                hashes = keys[start : start + _SHINGLES_PER_BATCH, None] * multipliers
                hashes += increments
                np.minimum(signature, hashes.min(axis=0), out=signature)
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one 64-bit LSH bucket key per band for each signature."""
        weighted = signatures * (self._random(self.bands * self.rows, 3) | 1)
        return weighted.reshape(-1, self.bands, self.rows).sum(axis=2).view(np.int64)

    def reaches(self, intersection_size, union_size):
        """Check whether these sizes, given as arrays or columns, meet the Jaccard threshold."""
        return 100 * intersection_size >= self.percent * union_size

    def merge_linked(
        self, sets: Sequence[np.ndarray], labels: np.ndarray
    ) -> np.ndarray:
        """Return the minimum label in each set's connected component.

        Sets with equal labels are already connected, so a pair is compared only while its labels
        differ, and only if both sets have enough shingles that occur more than once. To match, it
        must share an LSH bucket, agree on enough signature values, and finally meet the Jaccard
        threshold on the full sets.
        """
        signatures = self.signatures(sets)
        buckets = np.ascontiguousarray(self.buckets(signatures).T)
        num_hashes = self.bands * self.rows
        threshold = self.percent / 100
        min_agreement = num_hashes * threshold - _SIGNATURE_MARGIN * math.sqrt(
            num_hashes * threshold * (1 - threshold)
        )
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        sizes = _sizes(sets)
        shared_counts = _count_known_shingles(shingles[counts > 1], sets)
        labels = labels.copy()
        for row in np.flatnonzero(self.reaches(shared_counts, np.maximum(sizes, 1))):
            max_overlap = np.minimum(shared_counts[:row], shared_counts[row])
            can_match = self.reaches(
                max_overlap, sizes[:row] + sizes[row] - max_overlap
            )
            shares_bucket = (buckets[:, :row] == buckets[:, row, None]).any(axis=0)
            candidates = np.flatnonzero(
                can_match & shares_bucket & (labels[:row] != labels[row])
            )
            agreement = (signatures[candidates] == signatures[row]).sum(axis=1)
            candidates = candidates[
                np.argsort(-agreement)[: np.count_nonzero(agreement >= min_agreement)]
            ]
            # Start with small batches: merging with the best candidate usually eliminates the rest.
            batch_size = 1
            while len(candidates):
                batch, candidates = candidates[:batch_size], candidates[batch_size:]
                overlap = _count_known_shingles(
                    sets[row], [sets[candidate] for candidate in batch]
                )
                matches = batch[
                    self.reaches(overlap, sizes[batch] + sizes[row] - overlap)
                ]
                if len(matches):
                    labels_to_merge = labels[np.append(matches, row)]
                    labels[np.isin(labels, labels_to_merge, kind="sort")] = (
                        labels_to_merge.min()
                    )
                    candidates = candidates[labels[candidates] != labels[row]]
                batch_size *= 4
        return labels
