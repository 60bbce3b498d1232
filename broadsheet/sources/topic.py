"""The article topic: message serialization, and file-backed and Kafka implementations."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.common import empty_to_null, coalesce_unknown
from broadsheet.functions.dates import ISO_MICROSECONDS
from broadsheet.functions.strict_json import parse_json_object
from broadsheet.schemas import ARTICLE, MESSAGE, MESSAGE_ORDER, MESSAGE_VALUE
from broadsheet.session import configure_session
from broadsheet.sources.inputs import stream_parquet
from broadsheet.sources.table import Table


def encode(raw_df: DataFrame) -> DataFrame:
    """Add `msg_key` (the article id) and `msg_value` (the article as JSON, with the ingestion time and mode)."""
    payload = F.struct(
        *ARTICLE,
        F.date_format(F.current_timestamp(), ISO_MICROSECONDS).alias("ingested_at"),
        F.lit("streaming").alias("ingestion_mode"),
    )
    return raw_df.withColumns(
        {
            "msg_key": empty_to_null(coalesce_unknown("article_id")),
            "msg_value": F.to_json(payload, {"ignoreNullFields": "false"}),
        }
    )


def decode(messages_df: DataFrame) -> DataFrame:
    """Parse `msg_value` into columns and add `is_valid`. Fields are null if the value isn't a single JSON object."""
    parsed_df = messages_df.withColumn(
        "_value", parse_json_object(F.col("msg_value"), MESSAGE_VALUE)
    )
    fields = [f"_value.{name}" for name in MESSAGE_VALUE]
    return parsed_df.select(
        *messages_df.columns, F.isnotnull("_value").alias("is_valid"), *fields
    )


class FolderTopic:
    """A topic backed by a directory of Parquet files.

    Messages are hash-partitioned by key, and an article's `ingest_seq` serves as its offset.
    """

    def __init__(self, spark: SparkSession, root: str, num_partitions: int = 3):
        self.messages = Table(
            configure_session(spark), f"{root}/topic", MESSAGE, holds_text=True
        )
        self.partitions = num_partitions

    def publish(self, raw_df: DataFrame, resume: bool = False) -> int:
        """Publish one message per row and return the number sent. `resume` skips rows already published."""
        messages_df = encode(raw_df).withColumns(
            {
                "topic_partition": F.pmod(F.hash("msg_key"), F.lit(self.partitions)),
                "msg_offset": F.col("ingest_seq"),
                "sent_at": F.current_timestamp(),
            }
        )
        if resume:
            return self.messages.insert_missing(messages_df, list(MESSAGE_ORDER))
        return self.messages.append(messages_df)

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Stream messages from the start of the topic, with at most `max_files` files per micro-batch."""
        return stream_parquet(
            self.messages.spark, self.messages.path, MESSAGE, max_files
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the Spark Kafka connector on the classpath."""

    spark: SparkSession
    servers: str
    name: str = "news-articles-raw"

    def publish(self, raw_df: DataFrame, resume: bool = False) -> int:
        """Publish one message per row. Kafka has no lookup of existing messages, so a resumed run resends them all."""
        observation = Observation()
        messages_df = encode(raw_df).selectExpr("msg_key as key", "msg_value as value")
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "topic": self.name,
        }
        messages_df.observe(observation, F.count("*").alias("rows")).write.save(
            format="kafka", **options
        )
        return observation.get["rows"]

    def stream(self, max_messages: int = 10_000_000) -> DataFrame:
        """Stream messages from the earliest offset, with at most `max_messages` per micro-batch."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": max_messages,
        }
        records_df = configure_session(self.spark).readStream.load(
            format="kafka", **options
        )
        return records_df.selectExpr(
            "offset as msg_offset",
            "partition as topic_partition",
            "timestamp as sent_at",
            "string(key) as msg_key",
            "string(value) as msg_value",
        )


Topic = FolderTopic | KafkaTopic
