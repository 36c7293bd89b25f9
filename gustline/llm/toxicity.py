"""Toxicity scoring with a bag-of-subwords classifier.

Each text is represented by the mean embedding of its words' character n-grams and scored by a
linear softmax layer (Joulin et al., 2017). The embeddings and softmax layer are trained jointly.
An unseen misspelling of an insult shares most n-grams, and thus embeddings, with the original.

The model is trained on a bounded sample. Scoring reads every text in full and needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, octet_length

from gustline.llm.arrays import enumerate_segments, lengths_to_offsets, concat_ranges
from gustline.llm.batches import with_text_columns, iter_text_slices
from gustline.llm.hashing import GOLDEN_RATIO_64
from gustline.llm.optimizer import Adam, softmax
from gustline.llm.words import Words

SHORTEST_GRAM, LONGEST_GRAM = 3, 6
BUCKET_BITS = 21
SLICE_BYTES = 512 << 10
FULL_PACE = 20
WEIGHT_DECAY = 1e-6


@dataclass(frozen=True)
class _Bags:
    """Sparse word counts per text, plus the n-gram hash buckets of each distinct word."""

    texts: np.ndarray
    words: np.ndarray
    repeats: np.ndarray
    gram_words: np.ndarray
    grams: np.ndarray
    n_texts: int
    n_words: int

    @classmethod
    def of(cls, column: pa.Array) -> "_Bags":
        tokens = Words.normalised(column)
        vocab, word_ids = np.unique(tokens.hashes(), return_inverse=True)
        token_idx = np.empty(len(vocab), np.int64)
        token_idx[word_ids] = np.arange(len(word_ids))
        text_ids = np.repeat(np.arange(len(column)), tokens.counts)
        pairs, counts = np.unique(text_ids << 32 | word_ids, return_counts=True)
        ngrams = _hash_subwords(
            tokens.data, tokens.starts[token_idx], tokens.ends[token_idx]
        )
        return cls(
            pairs >> 32, pairs & 0xFFFFFFFF, counts, *ngrams, len(column), len(vocab)
        )

    def totals(self, ngram_values: np.ndarray | None = None) -> np.ndarray:
        """Sum `ngram_values` per text, or count the n-grams if no values are given."""
        per_word = np.bincount(self.gram_words, ngram_values, self.n_words)
        return np.bincount(
            self.texts, per_word[self.words] * self.repeats, self.n_texts
        )

    def shares(self, buckets: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's n-grams in each bucket. `buckets` must be sorted."""
        selected = np.flatnonzero(np.isin(self.grams, buckets, kind="table"))
        selected = selected[np.argsort(self.gram_words[selected], kind="stable")]
        per_word = np.bincount(self.gram_words[selected], minlength=self.n_words)
        pair_idx, positions = enumerate_segments(per_word[self.words])
        columns = np.searchsorted(buckets, self.grams[selected])
        columns = columns[
            lengths_to_offsets(per_word)[self.words[pair_idx]] + positions
        ]
        flat_idx = self.texts[pair_idx] * len(buckets) + columns
        counts = np.bincount(
            flat_idx, self.repeats[pair_idx], self.n_texts * len(buckets)
        )
        return (
            counts.reshape(self.n_texts, len(buckets))
            / np.maximum(self.totals(), 1)[:, None]
        )


def _hash_subwords(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the word index and hash bucket of each n-gram. Spaces mark both word boundaries."""
    lengths = ends - starts
    offsets = lengths_to_offsets(lengths + 2)
    padded = np.full(offsets[-1], ord(" "), np.uint8)
    padded[concat_ranges(offsets[:-1] + 1, lengths)] = data[
        concat_ranges(starts, lengths)
    ]
    text = padded.tobytes().decode(errors="replace")
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    word_ids = (np.cumsum(code_points == ord(" ")) - 1) >> 1

    hashes = code_points * GOLDEN_RATIO_64
    words = []
    buckets = []
    for n in range(2, LONGEST_GRAM + 1):
        hashes = (hashes[:-1] + code_points[n - 1 :]) * GOLDEN_RATIO_64
        if n >= SHORTEST_GRAM:
            within_word = np.flatnonzero(word_ids[: len(hashes)] == word_ids[n - 1 :])
            words.append(word_ids[within_word])
            buckets.append((hashes[within_word] >> 64 - BUCKET_BITS).view(np.int64))
    return np.concatenate(words), np.concatenate(buckets)


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters, with one embedding per entry in `buckets`. Other n-grams embed to zero."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 32 << 20,
    seed: int = 0,
    **fit_kwargs: int,
) -> ToxicityModel:
    """Train on the `docs` (doc_id, text) labelled 0 or 1 in `labels` (doc_id, toxic).

    Collects a stratified sample of at most `max_rows` texts (half per class) and `max_bytes` in
    total, selected by a hash of the ID. Each text is weighted by the number of labelled rows it
    represents. `fit_kwargs` are passed to `fit`.

    Other labels and null IDs are dropped, IDs with both labels count as toxic, and texts are
    deduplicated. With no labelled texts, the model predicts every text as non-toxic.
    """
    valid_labels = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy(
        "doc_id"
    )
    valid_labels = valid_labels.agg(expr("int(max(toxic)) AS toxic"))
    class_sizes = dict(valid_labels.groupBy("toxic").count().collect())
    sample_key = expr(f"pmod(xxhash64(doc_id, {seed}), 1000000000000) / 1e12")
    non_toxic, toxic = (
        valid_labels.filter(
            (col("toxic") == label)
            & (sample_key * class_sizes.get(label, 0) < max_rows)
        )
        .orderBy(sample_key)
        .limit(max_rows // 2)
        for label in (0, 1)
    )
    texts = docs.selectExpr("doc_id", "coalesce(string(text), '') AS text")
    candidates = texts.join(broadcast(non_toxic.union(toxic)), "doc_id")

    # Apply the byte limit using lengths alone, before transferring any text.
    lengths = candidates.groupBy("doc_id").agg(
        F.sum(octet_length("text") + 1).alias("n_bytes")
    )
    lengths = (
        lengths.filter(f"n_bytes <= {max_bytes}")
        .withColumn("draw", sample_key)
        .toArrow()
    )
    lengths = lengths.sort_by("draw")
    n_selected = np.searchsorted(np.cumsum(lengths["n_bytes"]), max_bytes, "right")
    selected_ids = docs.sparkSession.createDataFrame(
        lengths.select(["doc_id"])[:n_selected]
    )
    sample = (
        candidates.join(broadcast(selected_ids), "doc_id")
        .select("text", "toxic")
        .distinct()
        .toArrow()
    )
    sample = sample.sort_by([("toxic", "ascending"), ("text", "ascending")])

    is_toxic = sample["toxic"].to_numpy()
    sample_sizes = np.maximum(np.bincount(is_toxic, minlength=2), 1)
    weights = (np.array([class_sizes.get(0, 0), class_sizes.get(1, 0)]) / sample_sizes)[
        is_toxic
    ]
    return fit(sample["text"], is_toxic, weights, seed=seed, **fit_kwargs)


def fit(
    texts: pa.Array,
    labels: np.ndarray,
    weights: np.ndarray,
    max_buckets: int = 2_048,
    dimensions: int = 8,
    n_steps: int = 150,
    seed: int = 0,
) -> ToxicityModel:
    """Jointly fit the embeddings, output weights and bias by minimising weighted cross-entropy.

    Only the `max_buckets` n-gram buckets with the highest toxicity scores get an embedding, and
    each one's effective learning rate grows with its score. Otherwise, the signal from a few
    insults among hundreds of words is outweighed by the many spuriously correlated n-grams.
    """
    bucket_scores = _score_bucket_toxicity(texts, labels)
    buckets = np.flatnonzero(bucket_scores)
    buckets = np.sort(
        buckets[np.argsort(-bucket_scores[buckets], kind="stable")[:max_buckets]]
    )
    feature_scale = FULL_PACE * bucket_scores[buckets] ** 2
    features = np.empty((len(labels), len(buckets)), np.float32)
    for start, batch in iter_text_slices(texts, SLICE_BYTES):
        features[start : start + len(batch)] = (
            _Bags.of(batch).shares(buckets) * feature_scale
        )

    weights = weights / max(weights.sum(), 1e-9)
    prior = np.clip(weights @ labels, 1e-3, 1 - 1e-3)
    embeddings = np.zeros((len(buckets), dimensions), np.float32)
    output = np.random.default_rng(seed).normal(0, dimensions**-0.5, (dimensions, 2))
    bias = np.log([1 - prior, prior])
    optimizer = Adam([embeddings, output, bias], 0.1, n_steps)
    for _ in range(n_steps):
        hidden = features @ embeddings
        d_logits = (softmax(hidden @ output + bias) - np.eye(2)[labels]) * weights[
            :, None
        ]
        d_embeddings = ((output @ d_logits.T).astype(np.float32) @ features).T
        optimizer.update(
            [
                d_embeddings + WEIGHT_DECAY * embeddings,
                hidden.T @ d_logits + WEIGHT_DECAY * output,
                d_logits.sum(axis=0),
            ]
        )
    return ToxicityModel(buckets, embeddings * feature_scale[:, None], output, bias)


def _score_bucket_toxicity(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Score each bucket in [0, 1] by how far its toxic rate's lower bound exceeds the base rate."""
    total_counts, toxic_counts = np.zeros((2, 1 << BUCKET_BITS), np.float32)
    for start, batch in iter_text_slices(texts, SLICE_BYTES):
        bags = _Bags.of(batch)
        for counts, weights in (
            (total_counts, None),
            (toxic_counts, labels[start + bags.texts]),
        ):
            per_word = np.bincount(bags.words, weights, bags.n_words).astype(np.float32)
            np.add.at(counts, bags.grams, per_word[bags.gram_words])
    # Lower bound of the Wilson score interval at two standard deviations.
    variance = (
        toxic_counts * (total_counts - toxic_counts) / np.maximum(total_counts, 1)
    )
    lower_bound = (toxic_counts + 2 - 2 * np.sqrt(variance + 1)) / (total_counts + 4)
    base_rate = (toxic_counts.sum(dtype=float) + 1) / (
        total_counts.sum(dtype=float) + 2
    )
    return np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column with the probability that the text is toxic.

    Null texts and texts with no words are scored from the bias alone. All rows, including
    duplicates, and all columns are preserved, except that an existing `score` is replaced.
    """
    # The logits are linear in the mean embedding, so precompute each embedding's log-odds.
    margins = model.embeddings @ (model.output[:, 1] - model.output[:, 0])

    def predict(texts: pa.Array) -> tuple[np.ndarray]:
        bucket_margins = np.zeros(1 << BUCKET_BITS, np.float32)
        bucket_margins[model.buckets] = margins
        bags = _Bags.of(texts)
        mean_margins = bags.totals(bucket_margins[bags.grams]) / np.maximum(
            bags.totals(), 1
        )
        return (softmax(model.bias + np.outer(mean_margins, [0, 1]))[:, 1],)

    return with_text_columns(docs, predict, "score double", SLICE_BYTES)
