"""Backward as-of (point-in-time) join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.series import Series, last_non_null

_SORT_COLUMNS = ("_time", "_goes_last", "_tie")


def as_of_join(
    events: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    event_order: tuple[str, str],
    update_order: tuple[str, str],
    into: str,
    inclusive: bool = True,
) -> DataFrame:
    """Join each event to the latest update for its key as of the event time, in the struct column ``into``.

    ``event_order`` and ``update_order`` each name a time column and an integer id column. Rows that match
    on both are deduplicated, and ties between updates with the same timestamp resolve to the highest id.
    An update at exactly the event time matches only if ``inclusive`` is true. The inputs are unioned
    and forward-filled, so no event-update pairs are generated.
    """

    def build_sort_columns(order: tuple[str, str], sorts_last: bool) -> list[Column]:
        exprs = (F.col(order[0]), F.lit(sorts_last), F.col(order[1]))
        return [expr.alias(name) for expr, name in zip(exprs, _SORT_COLUMNS)]

    payload = F.struct(*[name for name in updates.columns if name not in keys]).alias(
        into
    )
    timeline = events.select(
        "*", *build_sort_columns(event_order, inclusive)
    ).unionByName(
        updates.select(
            *keys, payload, *build_sort_columns(update_order, not inclusive)
        ),
        allowMissingColumns=True,
    )
    forward_filled = Series.of(timeline, keys, _SORT_COLUMNS).accumulate(
        **{into: last_non_null(F.col(into))}
    )
    return (
        forward_filled.where(F.col("_goes_last") == inclusive)
        .distinct()
        .rows.select(*events.columns, into)
    )
