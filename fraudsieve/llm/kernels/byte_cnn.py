"""A small CNN classifier over byte windows: embedding, multi-width convolutions, max pooling and softmax."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from numpy.lib.stride_tricks import as_strided

WINDOW_BYTES = 128
# Pads a window past the end of its text. This byte never occurs in valid UTF-8.
PADDING = 0xFF

_KERNEL_WIDTHS = (2, 3, 4)
_FILTERS_PER_WIDTH = 16
_EMBEDDING_SIZE = 8
_BATCH_WINDOWS = 64
_LEARNING_RATE = 0.02
# Adam's decay rates for the first and second moments of the gradient.
_ADAM_BETAS = (0.9, 0.99)

# All filters are stored as columns of one matrix, with the trailing weights of narrower filters masked to zero.
_MAX_KERNEL_WIDTH = max(_KERNEL_WIDTHS)
_FILTER_MASK = (
    np.arange(_MAX_KERNEL_WIDTH * _EMBEDDING_SIZE)[:, None]
    < np.repeat(_KERNEL_WIDTHS, _FILTERS_PER_WIDTH) * _EMBEDDING_SIZE
)


@dataclass(frozen=True)
class ByteCNN:
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, n_classes: int, rng: np.random.Generator) -> Self:
        n_inputs, n_filters = _FILTER_MASK.shape
        weights = (
            rng.normal(size=(256, _EMBEDDING_SIZE)) * 0.3,
            rng.normal(size=_FILTER_MASK.shape) * _FILTER_MASK / np.sqrt(n_inputs),
            np.zeros(n_filters),
            rng.normal(size=(n_filters, n_classes)) / n_filters,
            np.zeros(n_classes),
        )
        return cls(*(values.astype(np.float32) for values in weights))

    @classmethod
    def fit(
        cls, windows: np.ndarray, labels: np.ndarray, n_steps: int, seed: int
    ) -> Self:
        """Train with Adam. About half of each batch is randomly truncated so the model also learns short texts."""
        rng = np.random.default_rng(seed)
        model = cls.untrained(labels.max() + 1, rng)
        params = list(vars(model).values())
        moments = [np.zeros((2, *param.shape), np.float32) for param in params]
        for step in range(1, n_steps + 1):
            batch_idx = rng.integers(len(windows), size=_BATCH_WINDOWS)
            length_mask = np.arange(WINDOW_BYTES) < rng.integers(
                4, 2 * WINDOW_BYTES, size=(_BATCH_WINDOWS, 1)
            )
            gradients = model.gradients(
                np.where(length_mask, windows[batch_idx], PADDING), labels[batch_idx]
            )
            lr = _LEARNING_RATE * (1 - (step - 1) / n_steps)
            for param, gradient, (mean, mean_sq) in zip(params, gradients, moments):
                mean += (1 - _ADAM_BETAS[0]) * (gradient - mean)
                mean_sq += (1 - _ADAM_BETAS[1]) * (gradient**2 - mean_sq)
                param -= (
                    lr
                    * mean
                    / (1 - _ADAM_BETAS[0] ** step)
                    / (np.sqrt(mean_sq / (1 - _ADAM_BETAS[1] ** step)) + 1e-6)
                )
        return model

    def logits(self, windows: np.ndarray) -> np.ndarray:
        batches = (
            windows[start : start + _BATCH_WINDOWS]
            for start in range(0, len(windows), _BATCH_WINDOWS)
        )
        pooled = np.concatenate(
            [self._convolve(batch)[2].max(axis=0) for batch in batches]
        )
        return np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the mean cross-entropy gradients in field order. Only positions selected by max pooling contribute."""
        byte_ids, inputs, feature_maps = self._convolve(windows)
        max_positions = feature_maps.argmax(axis=0)
        rows = np.arange(len(windows))[:, None]
        hidden = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)
        grad_logits = softmax(hidden @ self.output + self.output_bias)
        grad_logits[rows[:, 0], labels] -= 1
        grad_logits /= len(windows)

        grad_pooled = grad_logits @ self.output.T * (hidden > 0)
        grad_embedded = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        selected_byte_ids = byte_ids[
            rows[:, :, None], max_positions[:, :, None] + np.arange(_MAX_KERNEL_WIDTH)
        ].ravel()
        return (
            np.column_stack(
                [
                    np.bincount(selected_byte_ids, column, 256)
                    for column in grad_embedded.T
                ]
            ),
            np.einsum("wfi,wf->if", inputs[max_positions, rows], grad_pooled)
            * _FILTER_MASK,
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the padded bytes, filter inputs and feature maps. The last two are indexed by (position, window)."""
        byte_ids = np.full(
            (len(windows), WINDOW_BYTES + _MAX_KERNEL_WIDTH - 1), PADDING, np.intp
        )
        byte_ids[:, :WINDOW_BYTES] = windows
        embedded = self.embedding.take(byte_ids, axis=0)
        window_stride, byte_stride, value_stride = embedded.strides
        shape = (WINDOW_BYTES, len(windows), len(self.filters))
        inputs = np.ascontiguousarray(
            as_strided(embedded, shape, (byte_stride, window_stride, value_stride))
        )
        feature_maps = inputs.reshape(-1, len(self.filters)) @ self.filters
        return byte_ids, inputs, feature_maps.reshape(WINDOW_BYTES, len(windows), -1)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def to_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into one or more padded windows. Return all windows and the window count per text."""
    counts = [max(1, -(-len(text) // WINDOW_BYTES)) for text in texts]
    padded = b"".join(
        text.ljust(count * WINDOW_BYTES, bytes([PADDING]))
        for text, count in zip(texts, counts)
    )
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES), np.array(counts)
