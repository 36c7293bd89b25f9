"""Language identification with a small byte-level convolutional network.

The network consists of a byte embedding, convolution filters of several widths, global max pooling
and a softmax output layer. It is trained on a bounded sample of fixed-size byte windows. Inference
scores each text in full, as a batch of windows, and requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, map_from_arrays, struct, xxhash64

from gustline.errors import DataQualityError
from gustline.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    unpack_binary_column,
)
from gustline.llm.batches import with_text_columns
from gustline.llm.optimizer import Adam, softmax

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
MAX_LANGUAGES = 1_000

WINDOW_BYTES = 128
PADDING_ID = 256
FILTER_WIDTHS = (2, 3, 5)
EMBEDDING_DIM = 8
BATCH_SIZE = 64


@dataclass(frozen=True)
class LanguageModel:
    """Byte-level CNN language classifier.

    Filters of all widths are stored as columns of one matrix, zero-padded to the maximum width.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(
        cls,
        languages: tuple[str, ...],
        filters_per_width: int,
        rng: np.random.Generator,
    ) -> "LanguageModel":
        mask = _filter_mask(filters_per_width)
        n_filters = mask.shape[1]
        initial_params = (
            rng.normal(0, 0.5, (PADDING_ID + 1, EMBEDDING_DIM)),
            rng.normal(0, mask.sum(axis=0) ** -0.5, mask.shape) * mask,
            np.zeros(n_filters),
            rng.normal(0, n_filters**-0.5, (n_filters, len(languages))),
            np.zeros(len(languages)),
        )
        return cls(languages, *(param.astype(np.float32) for param in initial_params))

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.embeddings,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of language probabilities per window."""
        pooled = np.empty((len(windows), len(self.filter_bias)), np.float32)
        for start in range(0, len(windows), BATCH_SIZE):
            _, _, feature_maps = self._convolve(windows[start : start + BATCH_SIZE])
            pooled[start : start + BATCH_SIZE] = feature_maps.max(axis=0)
        return softmax(
            np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the order of `parameters`."""
        byte_ids, patches, feature_maps = self._convolve(windows)
        max_positions = feature_maps.argmax(axis=0)[None]
        hidden = np.maximum(
            np.take_along_axis(feature_maps, max_positions, 0)[0] + self.filter_bias, 0
        )
        d_logits = softmax(hidden @ self.output + self.output_bias)
        d_logits[np.arange(len(labels)), labels] -= 1
        d_logits /= len(labels)
        d_hidden = d_logits @ self.output.T * (hidden > 0)

        # Max pooling backpropagates each filter's gradient only to its argmax patch.
        pool_indices = max_positions[0], np.arange(len(windows))[:, None]
        mask = _filter_mask(self.filters.shape[1] // len(FILTER_WIDTHS))
        d_filters = np.einsum("wfp,wf->pf", patches[pool_indices], d_hidden) * mask
        d_patches = (d_hidden[:, :, None] * self.filters.T).reshape(-1, EMBEDDING_DIM)
        pooled_ids = byte_ids[pool_indices].ravel()
        d_embeddings = np.stack(
            [np.bincount(pooled_ids, d, PADDING_ID + 1) for d in d_patches.T], axis=1
        )
        return [
            d_embeddings,
            d_filters,
            d_hidden.sum(0),
            hidden.T @ d_logits,
            d_logits.sum(0),
        ]

    def _convolve(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the byte ids, embedded patches and feature maps, indexed by (position, window)."""
        max_width = max(FILTER_WIDTHS)
        padded = np.full(
            (WINDOW_BYTES + max_width - 1, len(windows)), PADDING_ID, np.intp
        )
        padded[:WINDOW_BYTES] = windows.T
        byte_ids = sliding_window_view(padded, max_width, axis=0)
        patches = self.embeddings.take(byte_ids, axis=0).reshape(
            WINDOW_BYTES, len(windows), -1
        )
        feature_maps = patches.reshape(-1, len(self.filters)) @ self.filters
        return byte_ids, patches, feature_maps.reshape(WINDOW_BYTES, len(windows), -1)


def _filter_mask(filters_per_width: int) -> np.ndarray:
    byte_positions = np.arange(max(FILTER_WIDTHS) * EMBEDDING_DIM) // EMBEDDING_DIM
    return byte_positions[:, None] < np.repeat(FILTER_WIDTHS, filters_per_width)


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded byte windows and return them with each text's window offsets."""
    data, byte_offsets = unpack_binary_column(texts)
    offsets = lengths_to_offsets(-(-np.diff(byte_offsets) // WINDOW_BYTES))
    windows = np.full(offsets[-1] * WINDOW_BYTES, PADDING_ID, np.int16)
    windows[concat_ranges(offsets[:-1] * WINDOW_BYTES, np.diff(byte_offsets))] = data
    return windows.reshape(-1, WINDOW_BYTES), offsets


def train_language_model(
    labelled_docs: DataFrame,
    max_windows: int = 40_000,
    n_steps: int = 800,
    filters_per_width: int = 16,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on the `text` and `lang` columns.

    Collects at most `max_windows` windows to the driver: one per sampled text, roughly balanced
    across languages that have enough data. Sampling uses a hash of the text, so it is independent
    of row order and partitioning, and duplicate rows count once. Rows with no language or no
    letters are dropped. If no rows remain, the returned model has no languages.
    """
    sample = _sample_windows(labelled_docs, max_windows, seed)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    model = LanguageModel.random(tuple(languages), filters_per_width, rng)
    windows, _ = _split_into_windows(sample["window"])
    optimizer = Adam(model.parameters, 0.02, n_steps)
    for _ in range(n_steps if len(languages) > 1 else 0):
        indices = rng.integers(len(windows), size=BATCH_SIZE)
        # Randomly crop most windows so the model also learns to classify short texts.
        lengths = np.exp(
            rng.uniform(np.log(6), np.log(2 * WINDOW_BYTES), (BATCH_SIZE, 1))
        )
        shifts = (
            rng.random((BATCH_SIZE, 1)) * np.maximum(WINDOW_BYTES - lengths, 0)
        ).astype(np.intp)
        shifted = windows[
            indices[:, None], (np.arange(WINDOW_BYTES) + shifts) % WINDOW_BYTES
        ]
        batch = np.where(np.arange(WINDOW_BYTES) < lengths, shifted, PADDING_ID)
        optimizer.update(model.gradients(batch, labels[indices]))
    return model


def _sample_windows(labelled_docs: DataFrame, max_windows: int, seed: int) -> pa.Table:
    docs = labelled_docs.selectExpr(
        "string(text) AS text", "string(lang) AS lang"
    ).dropna()
    lang_counts = docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise DataQualityError(
            f"The column lang has over {MAX_LANGUAGES} different values"
        )
    fractions = map_from_arrays(
        lit([lang for lang, _ in lang_counts]).cast("array<string>"),
        lit([max_windows / len(lang_counts) / n for _, n in lang_counts]).cast(
            "array<double>"
        ),
    )
    sample_key = expr(f"pmod(xxhash64(text, {seed}), 1000000000000) / 1e12")
    sampled = docs.filter(
        (sample_key < fractions[col("lang")]) & col("text").rlike(LETTER_PATTERN)
    )
    start_expr = f"1 + pmod(hash(text, {seed}), greatest(octet_length(text) - {WINDOW_BYTES - 1}, 1))"
    windows = sampled.selectExpr(
        "lang", f"substring(binary(text), {start_expr}, {WINDOW_BYTES}) AS window"
    )
    return (
        windows.distinct()
        .orderBy(xxhash64("window", "lang"))
        .limit(max_windows)
        .toArrow()
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred` and its probability `score`.

    Probabilities are averaged over a text's windows, weighted by window length. Null texts and
    texts with no letters get `und` and a score of 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first. All rows are preserved, including duplicates. Existing
    `lang_pred` and `score` columns are overwritten; other columns pass through.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)

    def predict(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not model.languages:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        windows, offsets = _split_into_windows(texts)
        lengths = (windows != PADDING_ID).sum(axis=1, keepdims=True)
        weighted_probs = segment_sums(model.probabilities(windows) * lengths, offsets)
        has_letter = np.asarray(
            pc.match_substring_regex(texts, LETTER_PATTERN).fill_null(False)
        )
        scores = weighted_probs.max(axis=1) / np.maximum(
            weighted_probs.sum(axis=1), 1e-9
        )
        return (
            labels[np.where(has_letter, weighted_probs.argmax(axis=1), -1)],
            scores * has_letter,
        )

    return with_text_columns(docs, predict, "lang_pred string, score double")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language is in `languages` with a score of at least `min_score`.

    `languages` defaults to all of the model's languages. Rows are returned unchanged.
    """
    predictions = identify_language(
        docs.select(struct("*").alias("row"), "text"), model
    )
    is_allowed = col("lang_pred").isin(
        list(model.languages) if languages is None else languages
    )
    return predictions.filter(is_allowed & (col("score") >= min_score)).select("row.*")
