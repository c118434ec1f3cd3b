"""A small convolutional classifier over byte windows (based on Kim, EMNLP 2014).

The network consists of a byte embedding, convolutions with several filter widths, global max pooling,
and a softmax output layer.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 128
EMBEDDING_SIZE = 8
FILTER_WIDTHS = (2, 3, 5)
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_MIN_CROP_BYTES = 8


class ByteNetwork(NamedTuple):
    """Byte-level CNN parameters. All filters share one matrix, with narrower filters zero-padded to the maximum width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return a row of class probabilities for each zero-padded byte window."""
        return self._classify(self._convolve(_extract_patches(windows))[1].max(axis=0))[
            1
        ]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteNetwork:
        """Compute gradients of the mean cross-entropy loss. Only each filter's argmax position contributes."""
        patches = _extract_patches(windows)
        embedded, feature_maps = self._convolve(patches)
        pooled, grad_logits = self._classify(feature_maps.max(axis=0))
        batch_indices = np.arange(len(windows))
        grad_logits[batch_indices, labels] -= 1
        grad_logits /= len(windows)

        grad_conv = (grad_logits @ self.output.T) * (pooled > 0)
        max_indices = feature_maps.argmax(axis=0), batch_indices[:, None]
        grad_patches = grad_conv[:, :, None] * self.filters.T
        grad_embedding = np.zeros_like(self.embedding)
        np.add.at(
            grad_embedding,
            patches[max_indices].ravel(),
            grad_patches.reshape(-1, EMBEDDING_SIZE),
        )
        grad_filters = np.einsum(
            "wfi,wf->if", embedded[max_indices], grad_conv
        ) * _width_mask(self.filters.shape[1])
        return ByteNetwork(
            grad_embedding,
            grad_filters,
            grad_conv.sum(axis=0),
            pooled.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _convolve(self, patches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        leading_dims = patches.shape[:2]
        embedded = self.embedding.take(patches, axis=0).reshape(
            -1, _MAX_FILTER_WIDTH * EMBEDDING_SIZE
        )
        return embedded.reshape(*leading_dims, -1), (embedded @ self.filters).reshape(
            *leading_dims, -1
        )

    def _classify(self, max_features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(max_features + self.filter_bias, 0)
        logits = pooled @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _extract_patches(windows: np.ndarray) -> np.ndarray:
    """Extract byte patches of the maximum filter width, indexed by (position, window) so pooling runs over long rows."""
    return sliding_window_view(
        np.pad(windows, ((0, 0), (0, _MAX_FILTER_WIDTH - 1))).T,
        _MAX_FILTER_WIDTH,
        axis=0,
    )


def _width_mask(num_filters: int) -> np.ndarray:
    widths = np.repeat(FILTER_WIDTHS, num_filters // len(FILTER_WIDTHS))
    return np.arange(_MAX_FILTER_WIDTH).repeat(EMBEDDING_SIZE)[:, None] < widths


def init_network(
    num_classes: int, filters_per_width: int, rng: np.random.Generator
) -> ByteNetwork:
    num_filters = filters_per_width * len(FILTER_WIDTHS)
    params = (
        rng.normal(0, 0.5, (256, EMBEDDING_SIZE)),
        rng.normal(0, 0.2, (_MAX_FILTER_WIDTH * EMBEDDING_SIZE, num_filters))
        * _width_mask(num_filters),
        np.zeros(num_filters),
        rng.normal(0, 0.1, (num_filters, num_classes)),
        np.zeros(num_classes),
    )
    return ByteNetwork(*(param.astype(np.float32) for param in params))


def train(
    texts: Sequence[bytes],
    labels: np.ndarray,
    *,
    filters_per_width: int,
    steps: int,
    seed: int,
    batch_size: int = 64,
    learning_rate: float = 0.02,
) -> ByteNetwork:
    """Train with Adam on random crops of non-empty ``texts``. Crop lengths vary so the model also handles short texts."""
    rng = np.random.default_rng(seed)
    network = init_network(labels.max() + 1, filters_per_width, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    lengths = np.array([len(text) for text in texts])
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(texts), size=batch_size)
        crop_sizes = np.minimum(
            lengths[batch_indices],
            rng.integers(_MIN_CROP_BYTES, WINDOW_BYTES + 1, batch_size),
        )
        starts = rng.integers(lengths[batch_indices] - crop_sizes + 1)
        crops = [
            texts[index][start : start + size]
            for index, start, size in zip(batch_indices, starts, crop_sizes)
        ]
        grads = network.gradients(split_into_windows(crops)[0], labels[batch_indices])

        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def split_into_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into fixed-size, zero-padded windows. Return the windows and each window's source text index."""
    window_counts = [-(-len(text) // WINDOW_BYTES) for text in texts]
    padded = b"".join(
        text.ljust(count * WINDOW_BYTES, b"\0")
        for text, count in zip(texts, window_counts)
    )
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES), np.arange(
        len(texts)
    ).repeat(window_counts)
