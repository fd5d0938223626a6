"""Run ingestion jobs from a shell or a scheduler."""

import argparse
import json
from collections.abc import Sequence
from dataclasses import asdict

from feedwright.plans.load import DEFAULT_ERROR_TABLE, DEFAULT_TABLE, ingest_batch
from feedwright.plans.publish import publish_lines
from feedwright.session import build_session
from feedwright.sinks.layout import Store
from feedwright.sinks.warehouse import Warehouse
from feedwright.sources.files import HiddenInputError
from feedwright.sources.topics import open_topic, read_messages
from feedwright.specs import AmbiguousTableNameError
from feedwright.streaming.ingest import DEFAULT_STREAM_TABLE, ingest_stream
from feedwright.streaming.runner import StreamRun

_TOPIC_HELP = "a folder, or kafka://HOST:PORT/NAME"


def _build_warehouse(options: argparse.Namespace) -> Warehouse:
    stores = {
        options.table: Store(options.format, dict(options.option), options.path),
        options.error_table: Store(
            options.error_format, dict(options.error_option), options.error_path
        ),
    }
    return Warehouse(build_session(), options.warehouse, stores=stores)


def _load(options: argparse.Namespace) -> None:
    warehouse = _build_warehouse(options)
    report = ingest_batch(
        warehouse,
        options.input_path,
        options.table,
        options.error_table,
        detailed_errors=options.detailed_errors,
    )
    print(json.dumps(asdict(report)))


def _stream(options: argparse.Namespace) -> None:
    warehouse = _build_warehouse(options)
    messages = read_messages(
        warehouse.spark, open_topic(options.topic, options.batch_limit)
    )
    run = StreamRun(options.checkpoint, options.interval)
    ingest_stream(
        warehouse, messages, run, options.table, options.error_table
    ).awaitTermination()


def _publish(options: argparse.Namespace) -> None:
    publish_lines(build_session(), options.input_path, open_topic(options.topic))


def _parse_key_value(option: str) -> tuple[str, str]:
    key, value = option.split("=", 1)
    return key, value


def _add_destination_args(parser: argparse.ArgumentParser, table: str) -> None:
    parser.add_argument(
        "--table",
        default=table,
        help="where accepted records go (default: %(default)s)",
    )
    parser.add_argument(
        "--error-table",
        default=DEFAULT_ERROR_TABLE,
        help="where errors go (default: %(default)s)",
    )
    parser.add_argument(
        "--warehouse", help="folder for new tables (default: spark.sql.warehouse.dir)"
    )
    for prefix, table_label in (
        ("--", "a new table"),
        ("--error-", "a new error table"),
    ):
        repeatable_kwargs = {
            "action": "append",
            "default": [],
            "type": _parse_key_value,
            "metavar": "KEY=VALUE",
        }
        parser.add_argument(
            f"{prefix}format",
            default="parquet",
            help=f"file format of {table_label} (default: %(default)s)",
        )
        parser.add_argument(
            f"{prefix}option",
            help=f"a write option of {table_label}",
            **repeatable_kwargs,
        )
        parser.add_argument(
            f"{prefix}path", help=f"folder of {table_label}, if not in the warehouse"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    load = subparsers.add_parser(
        "load", help="load JSON-lines files of reviews or businesses"
    )
    load.add_argument("input_path", help="a file, folder or glob")
    load.add_argument(
        "--detailed-errors",
        action="store_true",
        help="keep the rejected lines in ERROR_TABLE_details",
    )
    _add_destination_args(load, DEFAULT_TABLE)
    load.set_defaults(run=_load)

    stream = subparsers.add_parser("stream", help="load COVID notices from a topic")
    stream.add_argument("topic", help=_TOPIC_HELP)
    stream.add_argument(
        "--checkpoint",
        required=True,
        help="folder that keeps this subscriber's progress",
    )
    stream.add_argument(
        "--interval",
        help="such as '10 seconds'; without it, load what has arrived and stop",
    )
    stream.add_argument(
        "--batch-limit",
        type=int,
        help="most bytes of a folder, or messages of Kafka, in one batch",
    )
    _add_destination_args(stream, DEFAULT_STREAM_TABLE)
    stream.set_defaults(run=_stream)

    publish = subparsers.add_parser(
        "publish", help="publish each line of some files as a message"
    )
    publish.add_argument("input_path", help="a file, folder or glob")
    publish.add_argument("topic", help=_TOPIC_HELP)
    publish.set_defaults(run=_publish)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.run(options)
    except (HiddenInputError, AmbiguousTableNameError) as error:
        parser.error(str(error))
