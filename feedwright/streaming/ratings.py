"""Compute running ratings from a stream of review lines, each with a `line_id` and `landed_at`."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedwright.execution import register_pickle_by_value
from feedwright.functions.values import rating
from feedwright.operators.records import accepted, classify
from feedwright.plans.load import DEFAULT_ERROR_TABLE
from feedwright.session import setting
from feedwright.sinks.keyed import KeyedTable
from feedwright.sinks.warehouse import Warehouse
from feedwright.specs import REVIEW
from feedwright.streaming.ingest import make_error_writer
from feedwright.streaming.runner import StreamRun

register_pickle_by_value(__name__)

# Stars are added and retracted for the lifetime of the stream. Decimals prevent rounding errors from accumulating.
_STARS_DECIMAL_TYPE = "DECIMAL(18, 16)"
_TOTAL_DECIMAL_TYPE = "DECIMAL(38, 16)"

_ERROR_SALT_BUCKETS = 256
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def maintain_running_ratings(
    warehouse: Warehouse,
    lines: DataFrame,
    run: StreamRun,
    table: str,
    error_table: str = DEFAULT_ERROR_TABLE,
) -> StreamingQuery:
    """Maintain each business's review count and mean stars in `table`, using the latest version of each review.

    Spark's state store holds the business and stars of each review version. A batch looks up only its own reviews
    there and appends deltas to each business's totals. It reads no table, so its cost does not grow with
    the history of other reviews.
    """
    ratings_table = KeyedTable(
        warehouse,
        table,
        f"business_id STRING, reviews BIGINT, rated BIGINT, star_total {_TOTAL_DECIMAL_TYPE}",
        keys=["business_id"],
        summed=True,
        visible="reviews > 0",
        shown=[
            "business_id",
            "reviews",
            "rated",
            "double(star_total) / nullif(rated, 0) AS avg_stars",
        ],
    ).create()

    def write_ratings(batch: DataFrame, batch_id: int) -> None:
        deltas = (
            accepted(batch)
            .groupBy("business_id")
            .agg(
                F.expr("sum(sign) AS reviews"),
                F.expr("sum(if(stars IS NULL, 0, sign)) AS rated"),
                F.expr(
                    f"sum(CAST(sign * stars AS {_STARS_DECIMAL_TYPE})) AS star_total"
                ),
            )
        )
        ratings_table.merge(deltas, batch_id)

    changelog = _build_changelog_entries(
        _collect_review_versions(classify(lines, REVIEW))
    )
    writers = {
        "ratings": write_ratings,
        "errors": make_error_writer(warehouse, error_table),
    }
    with setting(
        lines.sparkSession,
        "spark.sql.streaming.stateStore.providerClass",
        _ROCKSDB_STATE_STORE_PROVIDER,
    ):
        return run.start(changelog, writers, "update", concurrently=True)


def _collect_review_versions(classified: DataFrame) -> DataFrame:
    """Collect each review's `versions`, tagged with their batch timestamp (`current_timestamp` in a streaming query).

    Rejected lines are counted under salted per-batch keys, so that every line is read and parsed only once.
    """
    projected = classified.select(
        F.expr("if(error IS NULL, review_id, NULL) AS review_id"),
        F.unix_micros("landed_at").alias("landed_at"),
        "line_id",
        "business_id",
        rating().alias("stars"),
        "error",
    )
    error_group_sql = (
        f"struct(batch, pmod(hash(line_id), {_ERROR_SALT_BUCKETS}) AS part)"
    )
    version_sql = "struct(landed_at, line_id, business_id, stars, batch)"
    return (
        projected.mapInArrow(_drop_superseded_lines, projected.schema)
        .withColumn("batch", F.unix_millis(F.current_timestamp()))
        .groupBy(
            "review_id",
            "error",
            F.expr(f"if(error IS NULL, NULL, {error_group_sql}) AS error_group"),
        )
        .agg(
            F.expr(f"collect_list(if(error IS NULL, {version_sql}, NULL)) AS versions"),
            F.count("error").alias("errors"),
        )
    )


def _drop_superseded_lines(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep only the latest line per review within each Arrow batch, to limit state growth for hot keys."""
    for batch in batches:
        sorted_batch = batch.sort_by(
            [(column, "descending") for column in ("review_id", "landed_at", "line_id")]
        )
        review_ids = sorted_batch["review_id"]
        yield sorted_batch[:1]
        yield sorted_batch[1:].filter(
            pc.not_equal(review_ids[1:], review_ids[:-1]).fill_null(True)
        )


def _build_changelog_entries(updated_reviews: DataFrame) -> DataFrame:
    """When a review's latest version changes, emit an entry adding it and one retracting the previous version, if any.

    Each rejected line produces one entry with its `error`.
    """
    batch_timestamp = F.unix_millis(F.current_timestamp())
    version_pairs = updated_reviews.select(
        F.array_max("versions").alias("newest"),
        F.array_max(
            F.filter("versions", lambda version: version["batch"] != batch_timestamp)
        ).alias("counted"),
        "error",
        "errors",
    )
    signs_sql = """CASE
        WHEN error IS NOT NULL THEN array_repeat(0, int(errors))
        WHEN counted IS NULL THEN array(1)
        WHEN newest > counted THEN array(1, -1) END"""
    signed_entries = version_pairs.selectExpr("*", f"explode({signs_sql}) AS sign")
    return signed_entries.withColumn(
        "line", F.expr("if(sign > 0, newest, counted)")
    ).select("line.business_id", "line.stars", "error", "sign")
