"""Backfill a topic from files."""

from pyspark.sql import SparkSession

from feedwright.sources.files import read_lines
from feedwright.sources.topics import Topic


def publish_lines(spark: SparkSession, input_path: str, topic: Topic) -> None:
    """Publish each line of the matching files as one unmodified message, including blank, malformed and duplicate lines.

    Each task publishes its own partition. Blocks until every message is written, and raises on failure.
    """
    topic.publish(
        read_lines(spark, input_path).selectExpr("CAST(line AS BINARY) AS payload")
    )
