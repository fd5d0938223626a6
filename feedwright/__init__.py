"""Batch and streaming ingestion of JSON feeds into Spark tables, with tools to maintain their data quality."""

from feedwright.operators.records import classify, split_errors
from feedwright.plans.load import LoadReport, ingest_batch
from feedwright.plans.publish import publish_lines
from feedwright.session import build_session
from feedwright.sinks.layout import Store
from feedwright.sinks.warehouse import Warehouse
from feedwright.sources.files import read_lines
from feedwright.sources.topics import FolderTopic, KafkaTopic, read_messages
from feedwright.specs import BUSINESS, COVID, REVIEW, Field, RecordSpec
from feedwright.streaming.ingest import ingest_stream
from feedwright.streaming.runner import StreamRun

__all__ = [
    "BUSINESS",
    "COVID",
    "REVIEW",
    "Field",
    "FolderTopic",
    "KafkaTopic",
    "LoadReport",
    "RecordSpec",
    "Store",
    "StreamRun",
    "Warehouse",
    "build_session",
    "classify",
    "ingest_batch",
    "ingest_stream",
    "publish_lines",
    "read_lines",
    "read_messages",
    "split_errors",
]
