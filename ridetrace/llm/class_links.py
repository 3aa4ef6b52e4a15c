"""Find one similar pair between two classes of texts, if any, without aligning every pair.

Each class has a centre, and a text's radius is its edit distance to that centre. By the triangle
inequality, the distance between two texts is at least the distance between their centres minus
both radii. Ruling out a match between two large classes therefore takes one alignment per text
plus one for the centres.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np

from ridetrace.llm.order_minhash import (
    max_edit_distance,
    bounded_edit_distance,
    is_within_edit_distance,
)

# Up to this many candidates per class, aligning directly is cheaper than computing bounds.
_SMALL_HOST_COUNT = 3


class ClassLinker:
    """Links probe sequences to build-side shingle ``sequences`` labelled with ``classes``."""

    def __init__(
        self, sequences: list[np.ndarray], classes: np.ndarray, min_similarity: float
    ):
        self._hosts = sequences
        self._classes = classes
        self._min_similarity = min_similarity
        self._lengths = np.array([len(sequence) for sequence in sequences])
        self._centres: dict[int, np.ndarray] = {}
        self._merged_into: dict[int, int] = {}
        self._host_radius = cache(
            lambda idx: self._radius(sequences[idx], int(classes[idx]))
        )
        self._gap = cache(self._centres_apart)
        self.alignments = 0

    def links(
        self, probe: np.ndarray, probe_class: int, candidates: np.ndarray
    ) -> Iterator[int]:
        """Yield the first matching candidate of each class not yet connected to ``probe_class``."""
        probe_radius = cache(lambda: self._radius(probe, probe_class))
        for build_class in np.unique(self._classes[candidates]).tolist():
            if self._root(build_class) == self._root(probe_class):
                continue
            indices = candidates[self._classes[candidates] == build_class]
            limits = max_edit_distance(
                np.maximum(self._lengths[indices], len(probe)), self._min_similarity
            )
            if len(indices) > _SMALL_HOST_COUNT:
                radii = probe_radius() + np.array(
                    [self._host_radius(idx) for idx in indices.tolist()]
                )
                may_match = self._gap(probe_class, build_class) - radii <= limits
                indices, limits = indices[may_match], limits[may_match]
            for idx, limit in zip(indices.tolist(), limits.tolist()):
                self.alignments += 1
                if is_within_edit_distance(probe, self._hosts[idx], limit):
                    self._merged_into[self._root(probe_class)] = self._root(build_class)
                    yield idx
                    break

    def _root(self, class_id: int) -> int:
        while class_id in self._merged_into:
            class_id = self._merged_into[class_id]
        return class_id

    def _radius(self, text: np.ndarray, class_id: int) -> int:
        """Return an upper bound on the edit distance to the class centre (its first text seen)."""
        centre = self._centres.setdefault(class_id, text)
        limit = self._limit(text, centre)
        distance = self._edits(text, centre, limit)
        return distance if distance <= limit else max(len(text), len(centre))

    def _centres_apart(self, left_class: int, right_class: int) -> int:
        """Return a lower bound on the edit distance between two class centres.

        The bound is exact up to three times the edit limit, covering two radii plus one limit.
        """
        centres = self._centres[left_class], self._centres[right_class]
        return self._edits(*centres, 3 * self._limit(*centres))

    def _limit(self, left: np.ndarray, right: np.ndarray) -> int:
        return int(max_edit_distance(max(len(left), len(right)), self._min_similarity))

    def _edits(self, left: np.ndarray, right: np.ndarray, limit: int) -> int:
        self.alignments += 1
        return bounded_edit_distance(left, right, limit)
