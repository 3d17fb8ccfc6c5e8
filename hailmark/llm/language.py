"""Language identification with a byte-level CNN (based on Kim 2014), implemented in NumPy.

Each text is lower-cased, reduced to its words and split into fixed-length windows. Each window
passes through convolution filters of several widths, global max pooling and a softmax layer. The
prediction for a text is the mean of the probabilities of all its windows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from hailmark.llm.frames import annotate, stratified_sample, text_of
from hailmark.llm.words import (
    Words,
    byte_class,
    to_byte_buffer,
    split_at_offsets,
    sizes_to_offsets,
)

UNDETERMINED = "und"

WINDOW_BYTES = 96
# Consecutive windows overlap so that filters up to this width cover every position in a text.
MAX_FILTER_WIDTH = 6

_LETTER_BYTES = byte_class(rb"[a-z\x80-\xFF]")
_PADDING = 0xFF  # Never occurs in valid UTF-8
_LETTER_PATTERN = r"\p{L}"
# Keep inference batches small enough for the activations to fit in the CPU cache.
_WINDOWS_PER_BATCH = 48
_MODEL_SCHEMA = (
    "languages array<string>, arrays array<struct<shape: array<int>, of: array<float>>>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters and training sample size.

    The driver holds at most `max_docs * windows_per_doc` windows, 15 MB by default.
    """

    max_docs: int = 20_000
    windows_per_doc: int = 8
    widths: Sequence[int] = (2, 3, 5)
    filters_per_width: int = 16
    steps: int = 800
    batch_windows: int = 64
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """CNN classifier with one (width, byte, filter) array per filter width and a softmax layer."""

    languages: Sequence[str]
    filters: Sequence[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    @property
    def parameters(self) -> list[np.ndarray]:
        """All trainable parameter arrays."""
        return [*self.filters, self.weights, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the language probabilities for each window."""
        pooled = [_convolve(windows, kernel).max(axis=0) for kernel in self.filters]
        return _softmax(np.hstack(pooled) @ self.weights + self.bias)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss with respect to `parameters`."""
        feature_maps = [_convolve(windows, kernel) for kernel in self.filters]
        pooled = np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
        logit_grads = _softmax(pooled @ self.weights + self.bias)
        logit_grads[np.arange(len(labels)), labels] -= 1
        logit_grads /= len(labels)
        pooled_grads = np.hsplit(logit_grads @ self.weights.T, len(self.filters))
        kernel_grads = []
        for kernel, feature_map, pooled_grad in zip(
            self.filters, feature_maps, pooled_grads
        ):
            # Max pooling passes the gradient only to the bytes at each filter's max activation.
            max_positions = feature_map.argmax(axis=0)
            kernel_grad = np.zeros_like(kernel)
            for tap in range(len(kernel)):
                input_bytes = np.take_along_axis(windows, max_positions + tap, axis=1)
                np.add.at(
                    kernel_grad[tap],
                    (input_bytes, np.arange(kernel.shape[2])),
                    pooled_grad,
                )
            kernel_grads.append(kernel_grad)
        return [*kernel_grads, pooled.T @ logit_grads, logit_grads.sum(axis=0)]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet table."""
        arrays = [
            (list(array.shape), array.ravel().tolist()) for array in self.parameters
        ]
        spark.createDataFrame(
            [(list(self.languages), arrays)], _MODEL_SCHEMA
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by `save`."""
        languages, arrays = spark.read.parquet(path).first()
        *filters, weights, bias = (
            np.array(values, np.float32).reshape(shape) for shape, values in arrays
        )
        return cls(languages, filters, weights, bias)


def train_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model to predict `lang` from `text`, sampling with an equal quota per language.

    Rows with a null `doc_id` or `lang`, or with no letters, are skipped. Rows are deduplicated on
    (`doc_id`, `lang`), keeping the one whose sampled text sorts first. If no rows remain, the model
    has no languages.
    """
    if max(config.widths) > MAX_FILTER_WIDTH:
        raise ValueError(f"filters may be at most {MAX_FILTER_WIDTH} bytes wide")
    docs = labelled_docs.select(
        "doc_id", col("lang").cast("string").alias("label"), "text"
    )
    sample_keys = broadcast(stratified_sample(docs, config.max_docs))
    sample = docs.join(sample_keys, ["doc_id", "label"], "left_semi").filter(
        text_of().rlike(_LETTER_PATTERN)
    )
    sample = annotate(
        sample, "windows binary", partial(_sample_windows, most=config.windows_per_doc)
    )
    table = (
        sample.groupBy("doc_id", "label")
        .agg(F.min("windows").alias("windows"))
        .toArrow()
    )
    table = table.sort_by([("doc_id", "ascending"), ("label", "ascending")])

    data, offsets = to_byte_buffer(table["windows"].combine_chunks())
    languages, labels = np.unique(
        np.array(table["label"].to_pylist(), object), return_inverse=True
    )
    labels = np.repeat(labels, np.diff(offsets) // WINDOW_BYTES)
    return _fit(languages.tolist(), data.reshape(-1, WINDOW_BYTES), labels, config)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each full `text` as `lang_pred`, along with its `score`.

    The result is 'und' with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties are broken alphabetically. Predictions depend only on the text, so ids and
    duplicate rows have no effect. Existing columns with the same names are overwritten.
    """
    return annotate(
        docs, "lang_pred string, score double", partial(_predict, model=model)
    )


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return padded sliding windows, their unpadded lengths and each text's window offset."""
    words = Words(pc.utf8_lower(texts), _LETTER_BYTES)
    # Prepend a space for the first text; the others start at the previous text's trailing space.
    data = np.concatenate(
        [np.uint8([ord(" ")]), words.spaced, np.zeros(WINDOW_BYTES, np.uint8)]
    )
    bounds = words.spaced_offsets[words.bounds]
    stride = WINDOW_BYTES - MAX_FILTER_WIDTH + 1
    counts = np.maximum(-(-(np.diff(bounds) + 2 - MAX_FILTER_WIDTH) // stride), 1)
    text_idx = np.repeat(np.arange(len(texts)), counts)
    window_offsets = sizes_to_offsets(counts)
    starts = (
        bounds[text_idx]
        + (np.arange(len(text_idx)) - window_offsets[text_idx]) * stride
    )
    lengths = np.minimum(bounds[text_idx + 1] + 1 - starts, WINDOW_BYTES)
    windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW_BYTES)[starts]
    return _pad_windows(windows, lengths), lengths, window_offsets


def _pad_windows(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.where(np.arange(WINDOW_BYTES) < lengths[:, None], windows, _PADDING)


def _sample_windows(texts: pa.Array, most: int) -> dict[str, pa.Array]:
    """Sample and concatenate up to `most` evenly spaced windows from each text."""
    windows, _, window_offsets = _split_into_windows(texts)
    counts = np.diff(window_offsets)
    n_sampled = np.minimum(counts, most)
    text_idx = np.repeat(np.arange(len(texts)), n_sampled)
    positions = (
        (np.arange(len(text_idx)) - sizes_to_offsets(n_sampled)[text_idx])
        * counts[text_idx]
        // n_sampled[text_idx]
    )
    sampled = windows[window_offsets[text_idx] + positions].ravel()
    return {
        "windows": split_at_offsets(
            sampled, sizes_to_offsets(n_sampled) * WINDOW_BYTES
        ).cast(pa.binary())
    }


def _predict(texts: pa.Array, model: LanguageModel) -> dict[str, Sequence]:
    if not model.languages:
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": [0.0] * len(texts)}
    windows, lengths, window_offsets = _split_into_windows(texts)
    batches = np.split(
        windows, range(_WINDOWS_PER_BATCH, len(windows), _WINDOWS_PER_BATCH)
    )
    scores = (
        np.concatenate([model.probabilities(batch) for batch in batches])
        * lengths[:, None]
    )
    scores = np.add.reduceat(scores, window_offsets[:-1])
    has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    predictions = np.array(model.languages, object)[scores.argmax(axis=1)]
    return {
        "lang_pred": np.where(has_letter, predictions, UNDETERMINED),
        "score": np.where(has_letter, scores.max(axis=1) / scores.sum(axis=1), 0.0),
    }


def _convolve(windows: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """Return activations of shape (position, window, filter). One-hot input makes each tap a lookup."""
    columns = windows.T.astype(np.intp, order="C")
    n_positions = WINDOW_BYTES - len(kernel) + 1
    activations = kernel[0].take(columns[:n_positions], axis=0)
    for tap in range(1, len(kernel)):
        activations += kernel[tap].take(columns[tap : tap + n_positions], axis=0)
    return activations


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit(
    languages: list[str],
    windows: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
) -> LanguageModel:
    """Train with Adam and linear learning rate decay.

    About half of the windows are truncated to simulate short texts.
    """
    rng = np.random.default_rng(config.seed)
    n_filters = config.filters_per_width

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape).astype(np.float32)

    filters = [init_weights(width, 256, n_filters) for width in config.widths]
    n_classes = len(languages)
    softmax_layer = init_weights(len(filters) * n_filters, n_classes), init_weights(
        n_classes
    )
    model = LanguageModel(languages, filters, *softmax_layer)
    moments = [
        (np.zeros_like(param), np.zeros_like(param)) for param in model.parameters
    ]
    for step in range(1, config.steps + 1 if n_classes > 1 else 0):
        batch_idx = rng.integers(len(windows), size=config.batch_windows)
        lengths = rng.integers(MAX_FILTER_WIDTH, 2 * WINDOW_BYTES, len(batch_idx))
        grads = model.gradients(
            _pad_windows(windows[batch_idx], lengths), labels[batch_idx]
        )
        lr = config.learning_rate * (1 - (step - 1) / config.steps)
        for param, grad, (mean, mean_sq) in zip(model.parameters, grads, moments):
            mean += 0.1 * (grad - mean)
            mean_sq += 0.001 * (grad**2 - mean_sq)
            param -= (
                lr
                * mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_sq / (1 - 0.999**step)) + 1e-8)
            )
    return model
