"""Weakly supervised toxicity scoring with labelling functions, a generative label model and a linear classifier.

The labelling functions (voters) run on every document. Spark counts the vote patterns, at most 2 ** 20 per known
label, and the label model maps each pattern to a posterior probability. The classifier is trained on these soft
labels, using both labelled and unlabelled documents, so it generalizes to words that no voter covers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.llm.batches import map_texts
from broadsheet.llm.documents import row_key
from broadsheet.llm.features import SparseRows
from broadsheet.llm.label_model import LabelModel, fit_label_model
from broadsheet.llm.linear import Ftrl, LinearModel, softmax
from broadsheet.llm.originals import deduplicate_labelled_texts
from broadsheet.llm.sampling import (
    binary_labels,
    class_sizes,
    collect_examples,
    featurize_sample,
    stratified_sample,
    class_prior_weights,
    join_texts,
)
from broadsheet.llm.simhash import compute_fingerprints
from broadsheet.llm.voters import (
    VOTER_CLASSES,
    TOXIC_PATTERNS,
    TERM_BITS,
    Voters,
    matches_any,
    select_discriminative_terms,
    term_counts,
    unpack_votes,
)
from broadsheet.operators.joins import salted_join
from broadsheet.workspace import materialize

OPTIMIZER = Ftrl(rate=1.0, smoothing=0.1, l1=0.02, l2=0.01, epochs=5)
# Selection thresholds for mined lexicon terms, classifier terms and high-confidence classifier terms.
LEXICON_TERM_FILTER = "evidence >= 6 and lift >= 15"
CLASSIFIER_TERM_FILTER = "evidence >= 5 and lift >= 10"
HIGH_CONFIDENCE_TERM_FILTER = "evidence >= 7 and lift >= 15"
# Individual terms are downweighted relative to the combined high-confidence count, which adds no signal above its cap.
TERM_EMPHASIS, MAX_JOINT_COUNT = 0.3, 2.0
# Examples of the same class are deduplicated if their SimHashes are within this Hamming distance.
NEAR_DUPLICATE_RADIUS = 12
# The regex compilation cost is incurred once per slice.
SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Sorted term hashes used as classifier features (`terms`) and their high-confidence subset (`certain`)."""

    terms: np.ndarray
    certain: np.ndarray

    def features(self, texts: pa.Array) -> SparseRows:
        """Return term counts normalized by the square root of text length, to dampen chance matches in long texts.

        Two trailing columns cover insults too rare to get their own weight: the combined count of high-confidence
        terms, and whether any toxic pattern matches.
        """
        counts = term_counts(texts)
        has_toxic_pattern = matches_any(texts, TOXIC_PATTERNS.values())
        scale = 1 / np.sqrt(1 + counts.sums(counts.values) / 100)
        vocab_counts = counts.within(self.terms)
        high_confidence_counts = vocab_counts.within(self.certain)
        aggregate_features = np.column_stack(
            [
                np.minimum(
                    high_confidence_counts.sums(high_confidence_counts.values) * scale,
                    MAX_JOINT_COUNT,
                ),
                has_toxic_pattern,
            ]
        )
        row_ends = np.repeat(vocab_counts.offsets[1:], 2)
        columns = np.insert(
            vocab_counts.columns,
            row_ends,
            np.tile((1 << TERM_BITS) + np.arange(2), len(vocab_counts)),
        )
        values = np.insert(
            TERM_EMPHASIS * vocab_counts.values * vocab_counts.spread(scale),
            row_ends,
            aggregate_features.ravel(),
        )
        return SparseRows(
            vocab_counts.offsets + 2 * np.arange(len(vocab_counts.offsets)),
            columns,
            values,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted toxicity model. `classifier` computes the scores; `label_model` only provides diagnostics on `VOTERS`."""

    vocabulary: Vocabulary
    classifier: LinearModel
    label_model: LabelModel

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the probability that each text is toxic."""
        return [softmax(self.classifier.logits(self.vocabulary.features(texts)))[:, 1]]


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    may_teach: Column | None = None,
    max_examples: int = 8000,
) -> ToxicityModel:
    """Fit a toxicity model on `docs` (`doc_id`, `text`) and `labels` (`doc_id`, `label` 0 or 1), which may be empty.

    Votes and their statistics cover all documents. Discriminative terms are mined from all labelled documents after
    deduplication and are used by both the voters and the classifier. The classifier is trained on at most
    `max_examples` documents that satisfy `may_teach`, half from each class. A known label overrides the posterior.
    Without training documents, every text scores 0.5.
    """
    docs = docs.select(
        "doc_id",
        "text",
        (F.lit(True) if may_teach is None else may_teach).alias("may_teach"),
    )
    docs = docs.withColumn("row_key", row_key())
    labelled = materialize(
        binary_labels(labels).join(
            docs.select("doc_id").distinct(), "doc_id", "left_semi"
        )
    )
    voters, mined_vocabulary = _mine_terms(docs, labelled)

    passthrough_columns = ["doc_id", "row_key", "may_teach"]
    votes = materialize(
        map_texts(
            docs, voters.vote, {"pattern": "bigint"}, passthrough_columns, SLICE_BYTES
        )
    )
    votes = materialize(salted_join(votes, labelled, ["doc_id"], "row_key", "left"))
    label_model = _fit_to_vote_patterns(votes.groupBy("pattern", "label").count())

    @F.arrow_udf("double")
    def posterior(patterns: pa.Array) -> pa.Array:
        return pa.array(
            label_model.posterior(unpack_votes(patterns.to_numpy())).round(9)
        )

    soft_labels = votes.filter("may_teach").select(
        "row_key", F.coalesce("label", posterior("pattern")).alias("toxic")
    )
    soft_labels = materialize(
        soft_labels.withColumn("label", (F.col("toxic") >= 0.5).cast("int"))
    )
    class_counts = class_sizes(soft_labels)
    sample = join_texts(
        stratified_sample(soft_labels, class_counts, max_examples // 2), docs, "row_key"
    )
    return ToxicityModel(
        *_fit_classifier(sample, class_counts, mined_vocabulary), label_model
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    passthrough_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return `passthrough_columns` and the toxicity probability (`score`) for every row, including duplicates.

    Scoring reads only `text`, without truncation. Null and empty texts score like a text with no discriminative terms.
    """
    return map_texts(
        docs, model.predict, {"score": "double"}, passthrough_columns, SLICE_BYTES
    )


def _mine_terms(docs: DataFrame, labelled: DataFrame) -> tuple[Voters, Vocabulary]:
    deduplicated = deduplicate_labelled_texts(docs, labelled, NEAR_DUPLICATE_RADIUS)
    terms = map_texts(
        deduplicated,
        lambda texts: term_counts(texts).to_arrow()[:1],
        {"terms": "array<bigint>"},
        ["label"],
    )
    lexicon, classifier_terms, high_confidence_terms = select_discriminative_terms(
        terms, LEXICON_TERM_FILTER, CLASSIFIER_TERM_FILTER, HIGH_CONFIDENCE_TERM_FILTER
    )
    return Voters(lexicon), Vocabulary(classifier_terms, high_confidence_terms)


def _fit_to_vote_patterns(pattern_counts: DataFrame) -> LabelModel:
    patterns, known_labels, counts = (
        pattern_counts.toArrow()
        .sort_by([("pattern", "ascending"), ("label", "ascending")])
        .columns
    )
    known_labels = known_labels.cast(pa.float64()).to_numpy()
    return fit_label_model(
        unpack_votes(patterns.to_numpy()),
        counts.to_numpy(),
        known_labels,
        VOTER_CLASSES,
    )


def _fit_classifier(
    sample: DataFrame, class_counts: dict, mined_vocabulary: Vocabulary
) -> tuple[Vocabulary, LinearModel]:
    deduplicated = _deduplicate_examples(sample, "toxic")
    classifier_terms, high_confidence_terms = select_discriminative_terms(
        deduplicated, CLASSIFIER_TERM_FILTER, HIGH_CONFIDENCE_TERM_FILTER
    )
    vocabulary = Vocabulary(
        np.union1d(classifier_terms, mined_vocabulary.terms),
        np.union1d(high_confidence_terms, mined_vocabulary.certain),
    )
    feature_schema = {"columns": "array<bigint>", "values": "array<double>"}
    examples = collect_examples(
        deduplicated,
        lambda texts: vocabulary.features(texts).to_arrow(),
        feature_schema,
        ["label", "toxic"],
    )
    features = SparseRows.from_arrow(examples["columns"], examples["values"])
    soft_labels = examples["toxic"].to_numpy()
    sample_weights = class_prior_weights(examples["label"].to_numpy(), class_counts)
    return vocabulary, OPTIMIZER.fit(
        features, np.column_stack([1 - soft_labels, soft_labels]), sample_weights
    )


def _deduplicate_examples(sample: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Add each text's distinct `terms` and drop near-duplicates, which would make all their words look discriminative."""

    def featurize(texts: pa.Array) -> list[pa.Array]:
        return [
            term_counts(texts).to_arrow()[0],
            compute_fingerprints(texts, shingle_words=3),
        ]

    schema = {"terms": "array<bigint>", "fingerprint": "bigint"}
    examples = materialize(
        featurize_sample(
            sample, featurize, schema, ["text", "label", *passthrough_columns]
        )
    )
    fingerprint_table = (
        examples.select("lot", "label", "fingerprint").toArrow().sort_by("lot")
    )
    fingerprints = fingerprint_table["fingerprint"].to_numpy().view(np.uint64)
    labels = fingerprint_table["label"].to_numpy()
    is_duplicate = [
        (
            (
                np.bitwise_count(fingerprints[:row] ^ fingerprints[row])
                <= NEAR_DUPLICATE_RADIUS
            )
            & (labels[:row] == labels[row])
        ).any()
        for row in range(len(fingerprint_table))
    ]
    duplicates = sample.sparkSession.createDataFrame(
        fingerprint_table.filter(pa.array(is_duplicate, pa.bool_()))
    )
    return examples.join(F.broadcast(duplicates), "lot", "left_anti")
