"""Tests for the ML models: accuracy on held-out articles and recovery of synthetic topics."""

import random
from datetime import timedelta

import pytest

from broadsheet.operators import classifiers, topics
from broadsheet.operators.silver import clean_articles
from broadsheet.queries import insights
from tests.helpers import (
    NOW,
    SAMPLE_ARTICLE_TEXT,
    article,
    assert_same_rows,
    get_expected_rows,
    create_input_df,
    rows_of,
    values,
)

GERMAN_TEXT = (
    "Der Rat der Stadt berät heute über den Haushalt und die neue Brücke am Hafen. " * 2
)
SPORTS_TEXT = (
    "Striker scores twice while keeper saves penalty during final match before cheering crowd. "
    * 2
)
ONE_DAY_LATER = NOW + timedelta(days=1)
KEYWORDS_SCHEMA = "language string, category string, keywords array<string>"


def create_usable_articles_df(spark, rows):
    return clean_articles(create_input_df(spark, "raw_articles", rows))


@pytest.mark.parametrize(
    ("query", "truth", "prediction", "least"),
    [
        (insights.learned_language, "label", "predicted_language", 0.93),
        (insights.learned_category, "category", "predicted_category", 0.8),
    ],
)
def test_classifier_meets_holdout_accuracy_and_is_independent_of_partitioning(
    spark, settings, sample_data, query, truth, prediction, least
):
    rows = rows_of(query(spark, sample_data))
    is_correct = [
        row[truth] == row[prediction] for row in rows if row["split"] == "test"
    ]
    assert len(is_correct) >= 100 and sum(is_correct) / len(is_correct) >= least
    settings({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(query(spark, sample_data), rows)


@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
def test_every_silver_article_is_labelled_and_counted_once(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected_seqs = values(get_expected_rows(data_dir, "silver_articles"), "ingest_seq")
    assert (
        values(insights.learned_language(spark, data_dir), "ingest_seq")
        == expected_seqs
    )
    assert (
        values(insights.learned_category(spark, data_dir), "ingest_seq")
        == expected_seqs
    )
    assert sum(
        values(insights.learned_topics(spark, data_dir), "article_count")
    ) == len(expected_seqs)


def test_language_classifier_trains_only_on_labels_before_cutoff(spark):
    rows = [
        article(1),
        article(2, content=GERMAN_TEXT, language="de"),
        article(3, content=GERMAN_TEXT, language="DE"),
    ]
    rows += [
        article(seq, content=GERMAN_TEXT, language="es", batch_at=NOW) for seq in (4, 5)
    ]
    predictions_df = classifiers.classify_languages(
        create_usable_articles_df(spark, rows), NOW
    )
    assert values(
        predictions_df, "ingest_seq", "label", "split", "predicted_language"
    ) == [
        (1, "en", "train", "en"),
        (2, "de", "train", "de"),
        (3, None, "unlabelled", "de"),
        (4, "es", "test", "de"),
        (5, "es", "test", "de"),
    ]


def test_category_class_requires_one_percent_of_articles_before_cutoff(spark):
    rows = [article(seq) for seq in range(196)]
    rows += [
        article(seq, content=SPORTS_TEXT, category=name)
        for seq, name in enumerate(["Sport", "Sport", "Rare", ""], 196)
    ]
    predictions_df = classifiers.classify_categories(
        create_usable_articles_df(spark, rows), NOW
    ).filter("ingest_seq >= 195")
    assert values(predictions_df, "ingest_seq", "split", "predicted_category") == [
        (195, "train", "Politics"),
        (196, "train", "Sport"),
        (197, "train", "Sport"),
        (198, "unlabelled", "Sport"),
        (199, "unlabelled", "Sport"),
    ]


def test_classifiers_handle_zero_or_one_training_class(spark):
    test_row = article(1, batch_at=ONE_DAY_LATER, content=SPORTS_TEXT, category="Sport")
    train_row = article(2, content=SAMPLE_ARTICLE_TEXT)
    assert values(
        classifiers.classify_languages(
            create_usable_articles_df(spark, [test_row]), NOW
        ),
        "predicted_language",
    ) == ["unknown"]
    assert values(
        classifiers.classify_categories(
            create_usable_articles_df(spark, [test_row]), NOW
        ),
        "predicted_category",
    ) == ["Non classé"]
    predictions_df = classifiers.classify_categories(
        create_usable_articles_df(spark, [test_row, train_row]), NOW
    )
    assert values(predictions_df, "predicted_category") == ["Politics", "Politics"]


def test_discovers_synthetic_topics_across_categories_regardless_of_partitioning(
    spark, settings
):
    rng = random.Random(1)

    def sample_keywords(count, language, prefix):
        return rng.sample([f"{prefix} {language} {i}" for i in range(15)], count)

    topic_sizes = {
        ("en", "flood"): 150,
        ("fr", "flood"): 130,
        ("en", "strike"): 110,
        ("fr", "vote"): 90,
        ("en", "vote"): 70,
    }
    rows = [
        (
            language,
            category,
            [
                *sample_keywords(8, language, topic),
                *sample_keywords(8, language, category),
                *sample_keywords(4, language, "filler"),
            ],
        )
        for (language, topic), size in topic_sizes.items()
        for category in rng.choices(["Local", "World", "Business"], k=size)
    ]
    articles_df = spark.createDataFrame([*rows, ("fr", "Local", [])], KEYWORDS_SCHEMA)

    def collect_topics(num_partitions):
        settings({"spark.sql.shuffle.partitions": str(num_partitions)})
        return sorted(
            topics.discover_topics(articles_df.repartition(num_partitions)).collect()
        )

    topic_rows = collect_topics(3)
    actual_topics = [
        (
            row.language,
            {keyword.split()[0] for keyword in row.keywords},
            row.article_count,
        )
        for row in topic_rows
    ]
    assert actual_topics == [
        *((language, {topic}, size) for (language, topic), size in topic_sizes.items()),
        ("fr", set(), 1),
    ]
    assert [row.category_count for row in topic_rows] == [3, 3, 3, 3, 3, 1]
    assert collect_topics(8) == topic_rows


def test_identical_articles_yield_one_topic_and_empty_input_yields_none(spark):
    articles_df = spark.createDataFrame(
        [(None, "Local", ["bridge"])] * 5, KEYWORDS_SCHEMA
    )
    assert values(topics.discover_topics(articles_df), "keywords", "article_count") == [
        (["bridge"], 5)
    ]
    assert topics.discover_topics(articles_df.limit(0)).isEmpty()
