"""Language and category classifiers, trained on the labels that the sites declare.

Both are multinomial naive Bayes over hashed terms. Training is a single aggregation of integer counts, so
the model is deterministic regardless of partitioning, and feature hashing bounds its size.
"""

from datetime import datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from broadsheet.functions.common import UNCLASSIFIED, UNKNOWN
from broadsheet.operators.keywords import with_keywords
from broadsheet.operators.silver import deduplicate_articles
from broadsheet.workspace import materialize

LANGUAGE_LABELS = ("fr", "en", "ar", "es", "de")
LANGUAGE_SAMPLE_LENGTH = 500
NUM_FEATURES = 1 << 16
# Most terms are rare, so add-one smoothing would outweigh the few term counts observed for a small class.
SMOOTHING = 0.05


def classify_languages(valid_articles: DataFrame, test_start: datetime) -> DataFrame:
    """Predict each article's language with a model trained on declared languages before `test_start`."""
    # Whole tokens capture function words; suffixes generalize to out-of-vocabulary words.
    words = F.split(F.lower(F.substring("content", 1, LANGUAGE_SAMPLE_LENGTH)), " ")
    suffixes = F.transform(words, lambda word: F.right(word, F.lit(3)))
    label = F.when(
        F.col("declared_language").isin(*LANGUAGE_LABELS), F.col("declared_language")
    )

    articles = _featurize(
        valid_articles, F.concat(words, suffixes), label.alias("label")
    )
    predictions = _fit_predict(_with_split(articles, test_start), fallback=UNKNOWN)
    return predictions.select(
        "ingest_seq", "label", "split", F.col("predicted").alias("predicted_language")
    )


def classify_categories(valid_articles: DataFrame, test_start: datetime) -> DataFrame:
    """Predict each article's category, among those with at least 1% of the articles before `test_start`."""
    # Remove stop words of all languages so that the features depend only on the text.
    tokenized = with_keywords(
        valid_articles.withColumn("language", F.lit(UNKNOWN)), limit=None
    )
    terms = F.expr(
        "flatten(zip_with(keywords, occurrences, (word, uses) -> array_repeat(word, int(uses))))"
    )
    articles = _featurize(tokenized, terms, F.col("category"))
    train_counts = (
        articles.filter(F.col("batch_at") < test_start).groupBy("category").count()
    )
    frequent_categories = train_counts.filter(
        F.col("count") * 100 >= train_counts.agg(F.sum("count")).scalar()
    )
    # Safe to collect: at most 100 categories can meet the 1% threshold.
    classes = [
        row.category
        for row in frequent_categories.collect()
        if row.category != UNCLASSIFIED
    ]

    labelled = articles.withColumn(
        "label", F.when(F.col("category").isin(classes), F.col("category"))
    )
    predictions = _fit_predict(_with_split(labelled, test_start), fallback=UNCLASSIFIED)
    return predictions.select(
        "ingest_seq",
        "category",
        "split",
        F.col("predicted").alias("predicted_category"),
    )


def _featurize(valid_articles: DataFrame, terms: Column, label: Column) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=NUM_FEATURES, inputCol="terms", outputCol="features"
    )
    featurized = hashing_tf.transform(valid_articles.withColumn("terms", terms))
    return materialize(
        deduplicate_articles(featurized).select(
            "ingest_seq", "batch_at", label, "features"
        )
    )


def _with_split(articles: DataFrame, test_start: datetime) -> DataFrame:
    time_split = F.when(F.col("batch_at") < test_start, "train").otherwise("test")
    return articles.withColumn(
        "split", F.when(F.isnull("label"), "unlabelled").otherwise(time_split)
    )


def _fit_predict(articles: DataFrame, fallback: str) -> DataFrame:
    """Fit on the training split and add `predicted` to all rows. Use `fallback` if the split is empty."""
    train = articles.filter(F.col("split") == "train")
    labels = sorted(row.label for row in train.select("label").distinct().collect())
    if not labels:
        return articles.withColumn("predicted", F.lit(fallback))
    indexed = train.withColumn(
        "number", F.array_position(F.lit(labels), F.col("label")) - 1
    )
    model = NaiveBayes(
        labelCol="number", smoothing=SMOOTHING, probabilityCol="", rawPredictionCol=""
    ).fit(indexed)
    return model.transform(articles).withColumn(
        "predicted", F.lit(labels)[F.col("prediction").cast("int")]
    )
