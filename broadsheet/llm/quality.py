"""A quality classifier: random-indexing word vectors, pooled per document and fed to a two-layer network.

Every word has a fixed, sparse random index vector. Its context vector is the sum of its neighbours' index vectors
across the corpus, so words used in similar contexts get similar vectors without supervision. Only the small network
is trained on labels. Digit and symbol sequences count as words and case is preserved, as both can signal low quality.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from broadsheet.llm.batches import flatten_lists, map_texts, aggregate_counts
from broadsheet.llm.documents import sanitized_text
from broadsheet.llm.features import hash_words
from broadsheet.llm.linear import calibration_split, fit_temperature, softmax
from broadsheet.llm.network import Network, fit_network
from broadsheet.llm.sampling import (
    binary_labels,
    class_sizes,
    collect_examples,
    stratified_sample,
    class_prior_weights,
    join_texts,
)
from broadsheet.workspace import materialize

# Words are hashed into 2 ** WORD_BITS vectors, so model size is independent of vocabulary size.
WORD_BITS = 15
DIMENSIONS = 64
# The nonzero entries of an index vector.
INDEX_ENTRIES = (1, -1, 1, -1)
# Pooling compares each word with those at these offsets. Offset 2 catches repeated words separated by commas.
NEIGHBOUR_OFFSETS = (1, 2)
# Scale down the mean vector's many dimensions so their noise doesn't dominate the few other features.
FEATURE_SCALES = np.array([0.25] * DIMENSIONS + [1.0] * (len(NEIGHBOUR_OFFSETS) + 2))
WORDS_PER_BATCH = 4096


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    network: Network
    temperature: float

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the probability that each text is high quality."""
        return [
            softmax(
                self.network.logits(pool_word_vectors(texts, self.vectors))
                / self.temperature
            )[:, 1]
        ]


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> QualityModel:
    """Fit word vectors on every `text` in `docs`, then train the network on `labels` (`doc_id`, `label` 0 or 1).

    The network and its temperature are fitted on at most `max_examples` labelled documents, half from each
    class and reweighted to the original class priors. With no valid labels, every text scores 0.5.
    """
    vectors = fit_word_vectors(docs)
    labelled = materialize(
        binary_labels(labels).join(
            docs.select("doc_id").distinct(), "doc_id", "left_semi"
        )
    )
    sizes = class_sizes(labelled)
    sample = join_texts(
        stratified_sample(labelled, sizes, max_examples // 2), docs, "doc_id"
    )

    def compute_features(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.FixedSizeListArray.from_arrays(
                pool_word_vectors(texts, vectors).ravel(), len(FEATURE_SCALES)
            )
        ]

    examples = collect_examples(
        sample, compute_features, {"pooled": "array<float>"}, ["label"]
    )
    inputs = flatten_lists(examples["pooled"])[0].reshape(-1, len(FEATURE_SCALES))
    classes = examples["label"].to_numpy()
    sample_weights = class_prior_weights(classes, sizes)
    train_idx, calib_idx = calibration_split(classes)
    network = fit_network(
        inputs[train_idx], classes[train_idx], sample_weights[train_idx], FEATURE_SCALES
    )
    temperature = fit_temperature(
        network.logits(inputs[calib_idx]), classes[calib_idx], sample_weights[calib_idx]
    )
    return QualityModel(vectors, network, temperature)


def score_quality(
    docs: DataFrame, model: QualityModel, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `carry` columns and `score`, the probability of label 1, for every row including duplicates.

    Scoring uses only `text`, without truncation. Null and empty texts are scored as having no words.
    """
    return map_texts(docs, model.predict, {"score": "double"}, carry)


def fit_word_vectors(docs: DataFrame) -> np.ndarray:
    """Fit a unit vector per hashed word: its context vector, minus the common component, plus its index vector."""
    vocab_size = 1 << WORD_BITS
    nonzero_dims = np.random.default_rng(0).integers(
        DIMENSIONS, size=(len(INDEX_ENTRIES), vocab_size), dtype=np.uint8
    )
    index_vectors = np.zeros((vocab_size, DIMENSIONS), np.float32)
    for entry, dims in zip(INDEX_ENTRIES, nonzero_dims, strict=True):
        index_vectors[np.arange(vocab_size), dims] += entry

    sums = aggregate_counts(
        docs.select(sanitized_text()),
        partial(_accumulate_context_vectors, nonzero_dims),
        index_vectors.size,
    )
    contexts = _l2_normalize(sums.reshape(index_vectors.shape).astype(np.float32))
    # The most frequent words co-occur with all others, giving every context vector a common component.
    common = _l2_normalize(contexts.mean(axis=0, keepdims=True))
    return _l2_normalize(
        contexts - (contexts @ common.T) * common + _l2_normalize(index_vectors)
    )


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Compute each text's mean word vector, the norm of that mean, neighbour similarities and log word count."""
    rows, word_ids = _word_indices(texts)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    sums = np.zeros((len(texts), DIMENSIONS))
    similarity = np.zeros((len(texts), len(NEIGHBOUR_OFFSETS)))
    for row, (row_start, row_end) in enumerate(pairwise(offsets.tolist())):
        for start in range(row_start, row_end, WORDS_PER_BATCH):
            batch = vectors.take(
                word_ids[
                    start : min(
                        start + WORDS_PER_BATCH + max(NEIGHBOUR_OFFSETS), row_end
                    )
                ],
                axis=0,
            )
            sums[row] += batch[:WORDS_PER_BATCH].sum(axis=0)
            similarity[row] += [
                np.vdot(batch[:-lag][:WORDS_PER_BATCH], batch[lag:][:WORDS_PER_BATCH])
                for lag in NEIGHBOUR_OFFSETS
            ]
    lengths = np.maximum(np.diff(offsets), 1)[:, None]
    means = sums / lengths
    pooled = [
        means,
        np.linalg.norm(means, axis=1),
        similarity / lengths,
        np.log(lengths),
    ]
    return np.column_stack(pooled).astype(np.float32)


def _word_indices(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and vector index of every word, in text order."""
    rows, hashes = hash_words(texts)
    return rows, (hashes >> (64 - WORD_BITS)).view(np.int64)


def _accumulate_context_vectors(
    places: np.ndarray, sums: np.ndarray, texts: pa.Array
) -> None:
    rows, word_ids = _word_indices(texts)
    is_same_text = rows[:-1] == rows[1:]
    left = word_ids[:-1][is_same_text]
    right = word_ids[1:][is_same_text]
    for starts, neighbours in ((left * DIMENSIONS, right), (right * DIMENSIONS, left)):
        for entry, dims in zip(INDEX_ENTRIES, places, strict=True):
            np.add.at(sums, starts + dims[neighbours], entry)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
