"""As-of join: match each event to the state in effect at its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedwright.functions.sql import identifier, identifiers
from feedwright.operators.ordered import OrderedGroups, previous_non_null


def asof_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    event_order: Sequence[str],
    state_order: Sequence[str],
) -> DataFrame:
    """Left-join each event to the latest state with the same `key` at or before the event's timestamp.

    `event_order` and `state_order` each name a time column and an integer ID column used as a tiebreaker. Events with
    a null timestamp never match. Both sides are sorted into a single timeline, so each event matches at most one state.
    """
    state_columns = [column for column in states.columns if column != key]

    def to_timeline(
        df: DataFrame, order_columns: Sequence[str], is_event: bool, struct_expr: str
    ) -> DataFrame:
        time, row_id = map(identifier, order_columns)
        return df.selectExpr(
            f"{identifier(key)} AS key",
            f"{time} AS time",
            f"{is_event} AS is_event",
            f"{row_id} AS id",
            struct_expr,
        )

    valid_states = states.dropna(subset=[key, state_order[0]]).distinct()
    timeline = to_timeline(events, event_order, True, "struct(*) AS event").unionByName(
        to_timeline(
            valid_states,
            state_order,
            False,
            f"struct({identifiers(state_columns)}) AS state",
        ),
        allowMissingColumns=True,
    )
    filled = OrderedGroups.of(timeline, ["key"], ["time", "is_event", "id"]).scan(
        in_force=previous_non_null("state")
    )
    return filled.rows.where("is_event").select("event.*", "in_force.*")
