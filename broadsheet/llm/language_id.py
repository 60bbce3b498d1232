"""Language identification by logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are fitted with
follow-the-regularised-leader (FTRL) on a bounded sample, where the L1 penalty zeroes out most n-grams, and then
calibrated by temperature scaling on held-out examples. Prediction is a single pass with no shuffle.
"""

import re
import zlib
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.batches import map_texts, aggregate_counts
from broadsheet.llm.documents import (
    DOCUMENT_SCHEMA,
    select_document_columns,
    sanitized_text,
)
from broadsheet.llm.features import SparseRows, ngram_counts
from broadsheet.llm.linear import (
    Ftrl,
    LinearModel,
    calibration_split,
    fit_temperature,
    softmax,
)
from broadsheet.llm.sampling import collect_examples, balanced_sample

UNDETERMINED = "und"
FEATURE_BITS = 18
OPTIMIZER = Ftrl(rate=1.0, smoothing=0.1, l1=0.003, l2=0.001, epochs=3)
EXCERPT_WORDS = (1, 2, 4, 8)
_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identifier. `rarity` holds the IDF weights, and `classifier` is None if `languages` is empty."""

    languages: list[str]
    rarity: np.ndarray
    classifier: LinearModel | None = None
    temperature: float = 1.0

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        """Return the most likely language of each text and its probability."""
        if not self.languages:
            return [pa.repeat(UNDETERMINED, len(texts)), pa.repeat(0.0, len(texts))]
        probs = softmax(
            self.classifier.logits(_tf_idf(texts, self.rarity)) / self.temperature
        )
        has_letter = pc.match_substring_regex(texts, _LETTER)
        predictions = pa.array(self.languages).take(probs.argmax(axis=1))
        return [
            pc.if_else(has_letter, predictions, UNDETERMINED),
            pc.if_else(has_letter, probs.max(axis=1), 0.0),
        ]


def fit_language_model(
    docs: DataFrame, max_examples: int = 4000, optimizer: Ftrl = OPTIMIZER
) -> LanguageModel:
    """Train on `text` and `lang`. Rows with a null or `und` language or no letters are not used as examples.

    The weights are fitted on at most `max_examples` distinct texts, balanced across languages so that rare ones
    are learned too. Allow a few hundred per language. Each text is used in full and again as a short excerpt;
    without this augmentation the model would be underconfident on short texts. Duplicates and texts with no
    letters don't count towards a language's quota.
    """
    labelled = docs.select(
        F.col("lang").cast("string").alias("label"), sanitized_text().alias("text")
    )
    labelled = labelled.filter(F.col("label") != UNDETERMINED)
    sample = balanced_sample(
        labelled.filter(F.col("text").rlike(_LETTER)), max_examples
    )
    frequencies = aggregate_counts(
        labelled.select("text"), _update_document_frequencies, 1 << FEATURE_BITS
    )
    idf = (1 + np.log((1 + labelled.count()) / (1 + frequencies))).astype(np.float32)

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        excerpts = pa.array(map(_sample_excerpt, texts.to_pylist()))
        return [*_tf_idf(texts, idf).to_arrow(), *_tf_idf(excerpts, idf).to_arrow()]

    schema = {"columns": "array<int>", "values": "array<float>"}
    examples = collect_examples(
        sample,
        extract_features,
        schema | {f"excerpt_{name}": schema[name] for name in schema},
        ["label"],
    )
    if not len(examples):
        return LanguageModel([], idf)

    languages, labels = np.unique(examples["label"].to_numpy(), return_inverse=True)
    train_rows, holdout_rows = (
        np.concatenate([rows, rows + len(labels)]) for rows in calibration_split(labels)
    )
    feature_arrays = [
        pa.chunked_array(examples[name].chunks + examples[f"excerpt_{name}"].chunks)
        for name in schema
    ]
    features, labels = SparseRows.from_arrow(*feature_arrays), np.tile(labels, 2)
    classifier = optimizer.fit(
        features.take(train_rows),
        np.eye(len(languages))[labels[train_rows]],
        np.ones(len(train_rows)),
    )
    temperature = fit_temperature(
        classifier.logits(features.take(holdout_rows)),
        labels[holdout_rows],
        np.ones(len(holdout_rows)),
    )
    return LanguageModel(languages.tolist(), idf, classifier, temperature)


def identify_languages(
    docs: DataFrame, model: LanguageModel, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `carry` columns, `lang_pred` and its probability `score` for every row, including duplicates.

    Prediction uses only `text`, without truncation. Texts that are null or have no letters get `und` and a score of 0,
    as do all texts if the model has no languages. Ties go to the alphabetically first language.
    """
    return map_texts(
        docs, model.predict, {"lang_pred": "string", "score": "double"}, carry
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents predicted to be in `languages` (default: all the model's languages) with at least `min_score`.

    Texts with no letters are always dropped. If the model has no languages, all other texts are kept.
    Duplicate rows get the same result, `lang` is left unchanged, and extra columns are dropped.
    """
    docs = select_document_columns(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(_LETTER))
    is_target_language = F.col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    predictions = identify_languages(docs, model, list(DOCUMENT_SCHEMA))
    return predictions.filter(
        is_target_language & (F.col("score") >= min_score)
    ).select(*DOCUMENT_SCHEMA)


def _sample_excerpt(text: str) -> str:
    """Sample a few consecutive words, choosing the length and position deterministically from a hash of the text."""
    words = re.findall(r"[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text)
    position_hash, length_index = divmod(zlib.crc32(text.encode()), len(EXCERPT_WORDS))
    start = position_hash % len(words)
    return " ".join(words[start : start + EXCERPT_WORDS[length_index]])


def _update_document_frequencies(frequencies: np.ndarray, texts: pa.Array) -> None:
    np.add.at(frequencies, ngram_counts(texts, FEATURE_BITS).columns, 1)


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalised TF-IDF vectors with sublinear (logarithmic) term frequencies."""
    counts = ngram_counts(texts, FEATURE_BITS)
    values = (1 + np.log(counts.values)) * idf[counts.columns]
    norms = np.sqrt(counts.sums(values**2), dtype=np.float32)
    return SparseRows(counts.offsets, counts.columns, values / counts.spread(norms))
