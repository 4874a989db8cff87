"""Distinguishes company-specific anomalies from industry-wide ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.defaults import SECOND_MS
from tickwatch.operators.companies import with_company
from tickwatch.operators.episodes import directed_moves
from tickwatch.scale.scratch import materialize_if_large
from tickwatch.scale.timeline import (
    Timeline,
    over_following_rows,
    last_before,
    sum_before,
)

# Sweep-line event types (start, query, end), ordered so that both interval bounds are inclusive.
_ENTER, _ASK, _LEAVE = -1, 0, 1


def count_industry_peers(
    anomalies: DataFrame, companies: DataFrame, radius_ms: int = 30 * SECOND_MS
) -> DataFrame:
    """For each distinct move, count the industry peers that moved in the same direction within `radius_ms`.

    Uses a sweep line to avoid a self-join. A stock is active within `radius_ms` of each of its moves, with
    overlapping intervals merged. A running sum of interval starts and ends gives the number of active stocks
    at each move. n_peers excludes the stock itself and is null where the industry is unknown.
    """
    moves = materialize_if_large(
        directed_moves(anomalies).select("code", "time", "direction").distinct()
    )
    move_timeline = Timeline(moves, ["code", "direction"], ["time"]).add(
        last_time=last_before("time"),
        next_time=over_following_rows(last_before("time")),
    )
    time = F.col("time")

    def build_event(kind: int) -> Column:
        return F.struct(
            (time + kind * radius_ms).alias("at"), F.lit(kind).alias("kind")
        )

    def is_disjoint(other_time: str) -> Column:
        return F.isnull(other_time) | (F.abs(F.col(other_time) - time) > 2 * radius_ms)

    move_events = F.array(
        F.when(is_disjoint("last_time"), build_event(_ENTER)),
        build_event(_ASK),
        F.when(is_disjoint("next_time"), build_event(_LEAVE)),
    )
    events = with_company(move_timeline.rows, companies).select(
        "code",
        "time",
        F.struct("industry", "direction").alias("crowd"),
        F.inline(F.array_compact(move_events)),
    )
    sweep = Timeline(materialize_if_large(events), ["crowd"], ["at", "kind"])
    query_events = sweep.add(present=sum_before(-F.col("kind"))).rows.filter(
        F.col("kind") == _ASK
    )
    n_peers = F.when(F.isnotnull("crowd.industry"), F.col("present") - 1)
    return query_events.select(
        "code", "time", "crowd.direction", "crowd.industry", n_peers.alias("n_peers")
    )
