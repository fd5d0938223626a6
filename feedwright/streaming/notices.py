"""Maintain each business's current state from the stream of COVID notices."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedwright.operators.ranking import MESSAGE_VERSION_COLUMNS, latest_per_key
from feedwright.operators.records import accepted, classify
from feedwright.plans.load import DEFAULT_ERROR_TABLE
from feedwright.sinks.keyed import KeyedTable
from feedwright.sinks.warehouse import Warehouse
from feedwright.specs import COVID
from feedwright.streaming.ingest import make_error_writer
from feedwright.streaming.runner import StreamRun


def filter_notices_with_business_id(classified: DataFrame) -> DataFrame:
    """Return the accepted notices with a non-null `business_id`."""
    return accepted(classified).where("business_id IS NOT NULL")


def keep_current_state(
    warehouse: Warehouse,
    messages: DataFrame,
    run: StreamRun,
    table: str,
    error_table: str = DEFAULT_ERROR_TABLE,
) -> StreamingQuery:
    """Upsert each business's latest notice into `table`. A late-arriving older message never overwrites a newer one."""
    schema = f"{COVID.schema.toDDL()}, message_id BIGINT, published_at TIMESTAMP"
    state_table = KeyedTable(
        warehouse, table, schema, keys=["business_id"], version=MESSAGE_VERSION_COLUMNS
    ).create()

    def write_states(batch: DataFrame, batch_id: int) -> None:
        state_table.merge(
            latest_per_key(
                filter_notices_with_business_id(batch),
                ["business_id"],
                MESSAGE_VERSION_COLUMNS,
            ),
            batch_id,
        )

    writers = {
        "states": write_states,
        "errors": make_error_writer(warehouse, error_table),
    }
    return run.start(classify(messages, COVID, "payload"), writers)
