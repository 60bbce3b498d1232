"""Small input tables of randomly combined edge-case values. All data, including the malformed text, is synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta

from broadsheet.operators.runs import STAGES
from broadsheet.schemas import ARTICLE
from tests.helpers import NOW, SAMPLE_ARTICLE_TEXT, make_site

SOURCES = [
    None,
    "",
    "unknown",
    "Herald",
    "herald",
    "A B",
    "A_B",
    "24/7 l'Écho",
    "007",
    "50%=x",
    "a*[b]",
    " ",
]
TITLES = [
    None,
    "",
    " a ",
    "a b",
    "four",
    "five!",
    "<b></b>",
    "Café crème",
    "Café crème",
    "📰" * 4,
]
TITLES += [
    "📰" * 70,
    "&amp;lt;b&amp;gt; stays",
    "1 < 2 > 0 <> 3 <",
    "line\r\nbreak\u0085 ",
    "100% %s sure",
]
CATEGORIES = [
    None,
    "",
    " ",
    "Non classé",
    "Sport",
    "sport",
    "<i>Sport</i>",
    "Éco",
    "Éco",
    "📰",
    "Ａ",
]
CATEGORIES += [f"Desk {number}" for number in range(6)]
CONTENTS = [
    None,
    "",
    "x" * 99,
    "x" * 100,
    "📰" * 100,
    f"<p\nclass='x'>{'y' * 98}</p>",
    "word " * 29,
    "word " * 30,
    "word " * 50,
    "mot " * 70,
    "long read " * 401,
    SAMPLE_ARTICLE_TEXT,
    SAMPLE_ARTICLE_TEXT.upper(),
    "Le maire de la ville est dans une réunion très longue avec elles. " * 3,
    "le the " + "neither " * 20,
    "zzz " * 99 + "the le la",
    "... " + "zzz " * 100 + "the",
    "İa économie_1 cœur abcd1 déjà DÉJÀ abc×def straße مُحمد with dans التي zero​width "
    * 2,
    "ب" * 20 + " " + "x" * 79,
    "ب" * 21 + " " + "x" * 78,
    "الحكومة التي أعلنت الخطة الجديدة " * 5,
]
DATES = [
    *(
        None,
        "",
        " ",
        "n/a",
        "2 hours ago",
        "20260105",
        "20261305",
        "2026-01-12",
        "2026-01-11T23:59",
        "0000-01-01",
    ),
    *(
        "2026-01-18T23:59:59",
        "2026-1-5t1:2:3z",
        "2026-01-05T10:00:00+02:00 (x)",
        "2026-01-04T10:00:00-0500",
    ),
    *(
        "2026-01-19T00:00:00",
        "2026-01-19T00:00:01",
        "2026-01-06T10:00:00.123Z",
        "2026-01-06T24:00:00",
    ),
    *(
        "2026-01-06 10:00:60",
        "2026-02-30T10:00:00",
        " 2026-01-13\t 9:00:00 ",
        "2026-01-13 09:00:00Z",
    ),
    *(
        "6/1/2026",
        "31/12/2025 7:05",
        "12/25/2025",
        "JANUARY 6, 2026",
        "Jan 6, 2026",
        "May 06,  1999",
    ),
    *(
        "1582-10-10T00:00:00",
        "0999-01-01T00:00:00",
        "9999-12-31",
        "2026-01-12\n",
        "٢٠٢٦-01-12",
    ),
]
URLS = [
    None,
    "",
    "https://a.b/c",
    "http://.x",
    "https://a",
    "ftp://a.b",
    "https://a b",
    "https://ab c",
    "HTTP://ab",
]
URLS += ["https://ab\n", "https://a\rb", "x" * 90]
LANGUAGES = [None, "", "unknown", "fr", "en", "ar", "es", "de", "FR", "fr-MA"]
MALFORMED_JSON = [
    None,
    "",
    " ",
    "null",
    "12",
    '"text"',
    '{"title": "cut',
    "{'title': 'x'}",
    "{} {}",
    "{}]",
    "[{}] x",
]
MALFORMED_JSON += [
    "[{}, 1]",
    "[{}, null]",
    "[[{}]]",
    "[{}],[{}]",
    "{},{}",
    "{}",
    "[]",
    "[{}]",
]


def generate_tables(seed=1):
    rng = random.Random(seed)
    choice = rng.choice
    article_ids = [
        None,
        "",
        "HOT",
        *["hot"] * 30,
        *[f"id{number}" for number in range(120)],
    ]
    run_ids = [f"run{number}" for number in range(25)] + ["hot"] * 10
    lineage_refs = [None, "", *[f"ref{number}" for number in range(90)]]

    def random_timestamp(num_values=5):
        return datetime(2025, 12, 31, 22, tzinfo=UTC) + timedelta(
            minutes=50 * rng.randrange(num_values), microseconds=7
        )

    def maybe_null(value):
        return choice([value, value, value, None])

    def random_article():
        return {
            "article_id": choice(article_ids),
            "title": choice(TITLES),
            "author": choice(TITLES),
            "published_at": choice(DATES),
            "category": choice(CATEGORIES),
            "content": choice(CONTENTS),
            "source": choice(SOURCES),
            "url": choice(URLS),
            "language": choice(LANGUAGES),
            "scraped_at": choice(DATES),
            "country": choice([None, "", "MA", "ma", "unknown"]),
        }

    def random_article_with_schema_drift():
        fields = random_article() | choice(
            [
                {},
                {"published_at": 1765423981},
                {"author": True},
                {"extra": {"title": "x"}},
            ]
        )
        return {
            name: value
            for name, value in fields.items()
            if name != choice([*ARTICLE, *"abcdefghij"])
        }

    def to_json_or_malformed(value):
        return (
            choice(MALFORMED_JSON)
            if rng.random() < 0.25
            else json.dumps(value, ensure_ascii=choice([True, False]))
        )

    def random_object_key(number):
        partition_paths = [
            "source=A_B/year=2025/month=09/day=1",
            "year=2025/month=x/day=12345/hour=00",
            "source=/xyear=1",
        ]
        prefix = choice(["bronze"] * 5 + ["Bronze", "bronze_x"])
        extension = choice([".json"] * 5 + [".tmp"])
        return f"{prefix}/{choice(partition_paths)}/{number}{extension}"

    def random_quality_report():
        failures = [
            {},
            [],
            3,
            None,
            {"title": 2, "Title": 1},
            {"url": "2", "date": 2.0, "a.b": -1, "": 0, "x": None},
        ]
        return to_json_or_malformed(
            {
                "summary": maybe_null(
                    {
                        "completeness_failures": choice(failures),
                        "validity_failures": choice(failures),
                    }
                )
            }
        )

    messages = [
        {
            "msg_offset": index // 3,
            "topic_partition": index % 3,
            "sent_at": random_timestamp(),
            "msg_key": choice(article_ids),
        }
        | {"msg_value": to_json_or_malformed(random_article_with_schema_drift())}
        for index in rng.sample(range(400), 250)
    ]
    gold_tables = [
        "articles_per_source",
        "articles_per_day",
        "articles_per_category",
        "top_keywords",
        "other",
    ]
    entities = [text for text in DATES if text is not None] + [
        str(NOW.date() - timedelta(n)) for n in range(40)
    ]
    snapshot_keys = {
        (choice(gold_tables), choice(entities), random_timestamp()) for _ in range(600)
    }
    snapshot_keys.add(("articles_per_source", "Herald", NOW))
    return {
        "raw_articles": [
            {"ingest_seq": seq, "batch_at": random_timestamp(), **random_article()}
            for seq in rng.sample(range(-50, 2**40), 400)
        ],
        "topic_messages": messages + rng.choices(messages, k=20) + messages[:1] * 50,
        "lake_objects": [
            {"object_key": random_object_key(number), "written_at": random_timestamp()}
            | {
                "body": to_json_or_malformed(
                    [
                        random_article_with_schema_drift()
                        for _ in range(rng.randrange(6))
                    ]
                )
            }
            for number in range(150)
        ],
        "news_sites": [make_site(), make_site("A B"), make_site("007", is_known=False)],
        "stored_sources": [
            {"source_id": source_id, "source_name": name, "created_at": maybe_null(NOW)}
            for source_id, name in [
                (2, "Herald"),
                (5, "unknown"),
                (6, "Retired"),
                (9, "Herald"),
            ]
        ],
        "stored_categories": [
            {"category_id": 3, "category_name": "Sport"},
            {"category_id": 7, "category_name": " Éco"},
        ],
        "stored_facts": [
            {
                "article_id": f"id{number}",
                "title": choice(TITLES[1:]),
                "word_count": maybe_null(rng.randrange(900)),
                "reading_time": maybe_null(rng.randrange(40) / 4),
                "is_long_form": choice([None, True, False]),
                "published_at": maybe_null(random_timestamp()),
                "date_id": choice(
                    [
                        None,
                        0,
                        -20250101,
                        2025011,
                        20250230,
                        20250331,
                        20250401,
                        202504011,
                    ]
                ),
                "source_id": choice([None, 2, 5, 9, -1]),
                "category_id": choice([None, 3, 7, 1]),
                "language_id": choice([None, *range(-1, 8)]),
                "loaded_at": maybe_null(random_timestamp()),
            }
            for number in range(80, 200)
        ],
        "gold_snapshots": [
            {
                "gold_table": name,
                "entity": entity,
                "computed_at": computed_at,
                "item_count": maybe_null(rng.randrange(5)),
            }
            for name, entity, computed_at in sorted(snapshot_keys)
        ],
        "run_events": [
            {
                "event_seq": number,
                "run_id": choice(run_ids),
                "event_at": random_timestamp(),
                "status": choice(
                    ["running", "running", "success", "success", "failed", "Success"]
                ),
                "dag_id": choice([None, "", "hourly", "unknown"]),
                "articles_in": maybe_null(2**31 - 1),
                "articles_out": maybe_null(rng.randrange(3)),
                "notes": choice([None, "", "scrape-only mode", "📰" * 600]),
            }
            for number in range(160)
        ],
        "lineage_events": [
            {
                "event_id": f"e{number}",
                "run_id": maybe_null(choice(run_ids)),
                "logged_at": maybe_null(random_timestamp()),
                "layer": choice([None, "Gold", *STAGES]),
                "input_ref": choice(lineage_refs),
                "output_ref": choice(lineage_refs),
                "record_count": choice([None, 0, 1, 2, 2**31 - 1, -(2**31)]),
            }
            for number in range(130)
        ],
        "quality_log": [
            {
                "log_id": f"q{number}",
                "run_id": maybe_null(choice(run_ids)),
                "checked_at": maybe_null(random_timestamp()),
            }
            | {
                "score": choice([None, 69.9, *[70.0, 100.0] * 6]),
                "report_json": random_quality_report(),
            }
            for number in range(70)
        ],
    }
