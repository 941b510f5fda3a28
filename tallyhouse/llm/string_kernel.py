"""Gap-weighted subsequence kernel (Lodhi et al., 2002) and an SVM trained on its Nystrom approximation.

Word similarity is based on shared subsequences of a fixed length. Each skipped character multiplies an
occurrence's weight by `decay`, so a word with inserted characters remains similar to the original.
Occurrences that skip more than `max_gaps` characters are pruned (Seewald and Kleedorfer, 2007), which
makes the cost linear in word length. Start-of-word and end-of-word markers count as characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    iter_bounded_slices,
    run_start_mask,
    mix64,
    lengths_to_segment_ids,
    concat_ranges,
    to_byte_buffers,
)

# Bit width of the subsequence feature hashes.
_FEATURE_BITS = 22
N_FEATURES = 1 << _FEATURE_BITS
_GAP_BITS = 4
_CHUNK_BYTES = 1 << 13
_NEWTON_STEPS = 25
_ROUNDING_TOLERANCE = 1e-4


def _add_boundary_markers(words: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        b"\x02", words.cast(pa.binary()), b"\x03", b""
    ).view(pa.string())


def _to_code_points(words: pa.Array) -> np.ndarray:
    return np.frombuffer(
        to_byte_buffers(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )


@dataclass(frozen=True)
class SubsequenceKernel:
    length: int = 5
    decay: float = 0.7
    max_gaps: int = 2

    def _patterns(self) -> list[tuple[int, ...]]:
        return [
            (0, *rest)
            for rest in combinations(
                range(1, self.length + self.max_gaps), self.length - 1
            )
        ]

    def _codes(self, code_points: np.ndarray) -> list[np.ndarray]:
        """Hash the characters for each subsequence position. XORing one code per position gives a feature ID."""
        hashes = (
            mix64(code_points.astype(np.uint64) + np.uint64(position + 1 << 32))
            for position in range(self.length)
        )
        return [hashed.view(np.int64) & N_FEATURES - 1 for hashed in hashes]

    def features(
        self, words: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield L2-normalized sparse feature vectors as (chunk slice, word indices in chunk, feature IDs, values)."""
        patterns = self._patterns()
        marked_words = _add_boundary_markers(words)
        for chunk in iter_bounded_slices(
            pc.binary_length(marked_words).to_numpy(), _CHUNK_BYTES
        ):
            lengths = pc.utf8_length(marked_words[chunk]).to_numpy()
            code_points = np.append(
                _to_code_points(marked_words[chunk]),
                np.zeros(self.length + self.max_gaps, np.uint32),
            )
            codes = [code << _GAP_BITS for code in self._codes(code_points)]
            word_ids, remaining_chars = lengths_to_segment_ids(
                lengths
            ) << _FEATURE_BITS + _GAP_BITS, -concat_ranges(-lengths, lengths)
            valid_starts = {
                span: np.flatnonzero(remaining_chars > span)
                for span in {pattern[-1] for pattern in patterns}
            }
            occurrences = []
            for pattern in patterns:
                packed = word_ids | pattern[-1] + 1 - self.length
                for code, offset in zip(codes, pattern):
                    packed ^= code[offset : offset + len(word_ids)]
                occurrences.append(packed[valid_starts[pattern[-1]]])

            packed = np.sort(np.concatenate(occurrences))
            keys = packed >> _GAP_BITS
            weights = self.decay ** np.arange(self.max_gaps + 1)
            is_first = run_start_mask(keys)
            values = np.bincount(
                np.cumsum(is_first) - 1, weights[packed & (1 << _GAP_BITS) - 1]
            )
            keys = keys[is_first]
            word_ids = keys >> _FEATURE_BITS
            yield chunk, word_ids, keys & N_FEATURES - 1, values / np.sqrt(
                np.bincount(word_ids, values**2)
            )[word_ids]

    def upper_bounds(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Return a cheap upper bound on the dot product of each word's feature vector with `weights`.

        Only the norm requires sorting the occurrences, so use its minimum, reached when no subsequence repeats.
        """
        lengths = pc.utf8_length(words.view(pa.string())).to_numpy() + 2
        bounds = np.zeros(len(words), np.float32)
        for length in np.unique(lengths[lengths >= self.length]).tolist():
            word_ids = np.flatnonzero(lengths == length)
            patterns = [offsets for offsets in self._patterns() if offsets[-1] < length]
            for chunk in np.array_split(
                word_ids,
                min(len(word_ids) * length // (8 * _CHUNK_BYTES) + 1, len(word_ids)),
            ):
                code_points = (
                    _to_code_points(_add_boundary_markers(words.take(chunk)))
                    .reshape(-1, length)
                    .T.ravel()
                )
                codes = [
                    code.astype(np.int32).reshape(length, -1)
                    for code in self._codes(code_points)
                ]
                dot_products, min_squared_norm = 0, 0
                for pattern in patterns:
                    count, gap_weight = length - pattern[-1], self.decay ** (
                        pattern[-1] + 1 - self.length
                    )
                    feature_ids = reduce(
                        xor,
                        (
                            code[offset : offset + count]
                            for code, offset in zip(codes, pattern)
                        ),
                    )
                    dot_products = dot_products + gap_weight * weights.take(
                        feature_ids
                    ).sum(axis=0)
                    min_squared_norm = min_squared_norm + count * gap_weight**2
                bounds[chunk] = np.maximum(dot_products, 0) / np.sqrt(min_squared_norm)
        return bounds

    def by_feature(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Collect `features` for a small set of words as (word indices, feature IDs, values), sorted by feature ID."""
        chunks = [
            (word_ids + chunk.start, feature_ids, values)
            for chunk, word_ids, feature_ids, values in self.features(words)
        ]
        word_ids, feature_ids, values = map(np.concatenate, zip(*chunks))
        order = np.argsort(feature_ids, kind="stable")
        return word_ids[order], feature_ids[order], values[order]

    def matrix(self, words: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the normalized kernel matrix between `words` and `landmarks`."""
        landmark_ids, landmark_features, landmark_values = self.by_feature(landmarks)
        similarities = np.zeros((len(words), len(landmarks)), np.float32)
        for chunk, word_ids, feature_ids, values in self.features(words):
            match_starts = np.searchsorted(landmark_features, feature_ids)
            match_counts = (
                np.searchsorted(landmark_features, feature_ids, "right") - match_starts
            )
            word_entries = lengths_to_segment_ids(match_counts)
            landmark_entries = concat_ranges(match_starts, match_counts)
            flat_indices = (
                word_ids[word_entries] * len(landmarks) + landmark_ids[landmark_entries]
            )
            products = values[word_entries] * landmark_values[landmark_entries]
            np.add.at(
                similarities[chunk].reshape(-1),
                flat_indices,
                products.astype(np.float32),
            )
        return similarities


@dataclass(frozen=True)
class KernelMachine:
    """Kernel SVM. A word's margin is `bias` plus the sum of its landmark similarities weighted by `coefficients`."""

    kernel: SubsequenceKernel
    landmarks: list[str]
    coefficients: list[float]
    bias: float

    def margins(self, words: pa.Array) -> np.ndarray:
        """Compute margins. Landmarks are pre-summed in feature space, so per-word cost is independent of their count."""
        margins = np.full(len(words), self.bias)
        if not self.landmarks:
            return margins
        weights = self._weights()
        for chunk, word_ids, feature_ids, values in self.kernel.features(words):
            margins[chunk] += np.bincount(
                word_ids, values * weights[feature_ids], chunk.stop - chunk.start
            )
        return margins

    def positive_margins(self, words: pa.Array) -> np.ndarray:
        """Return margins with non-positive values replaced by `-inf`. Faster than `margins` when few are positive."""
        bounds = (
            self.kernel.upper_bounds(words, self._weights())
            if self.landmarks
            else np.zeros(len(words))
        )
        candidates = np.flatnonzero(self.bias + bounds > -_ROUNDING_TOLERANCE)
        margins = np.full(len(words), -np.inf)
        exact_margins = self.margins(words.take(candidates))
        margins[candidates[exact_margins > 0]] = exact_margins[exact_margins > 0]
        return margins

    def _weights(self) -> np.ndarray:
        landmark_ids, feature_ids, values = self.kernel.by_feature(
            pa.array(self.landmarks)
        )
        weights = np.zeros(N_FEATURES, np.float32)
        np.add.at(
            weights,
            feature_ids,
            (values * np.array(self.coefficients)[landmark_ids]).astype(np.float32),
        )
        return weights


def fit_kernel_machine(
    kernel: SubsequenceKernel,
    landmarks: pa.Array,
    words: pa.Array,
    is_positive: np.ndarray,
    sample_weights: np.ndarray,
) -> KernelMachine:
    """Fit an SVM by minimizing the L2-regularized, weighted squared hinge loss with Newton's method in the primal."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    features = np.column_stack(
        [kernel.matrix(words, landmarks) @ whitening, np.ones(len(words), np.float32)]
    )
    targets = np.where(is_positive, 1, -1).astype(np.float32)
    sqrt_sample_weights = np.sqrt(sample_weights).astype(np.float32)

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + sample_weights @ np.maximum(1 - targets * (features @ weights), 0) ** 2
        )

    weights = np.zeros(features.shape[1], np.float32)
    for _ in range(_NEWTON_STEPS):
        is_support = targets * (features @ weights) < 1
        scaled = features[is_support] * sqrt_sample_weights[is_support, None]
        newton_weights = np.linalg.solve(
            scaled.T @ scaled + np.eye(len(weights)),
            scaled.T @ (targets * sqrt_sample_weights)[is_support],
        )
        next_weights = min(
            (
                weights + (newton_weights.astype(np.float32) - weights) / 2**n_halvings
                for n_halvings in range(4)
            ),
            key=objective,
        )
        if objective(next_weights) > 0.999 * objective(weights):
            break
        weights = next_weights
    landmark_words = landmarks.cast(pa.string()).to_pylist()
    return KernelMachine(
        kernel, landmark_words, (whitening @ weights[:-1]).tolist(), float(weights[-1])
    )
