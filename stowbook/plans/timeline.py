"""Point-in-interval range joins, implemented with equi-joins only.

Moments are the leaves of a segment tree. A span decomposes into a few nodes, a moment has one
ancestor per level, and the two share a node, exactly one, if the span contains the moment. Spans
can therefore be pre-aggregated per node before the join. An unbounded span maps to the root alone,
which avoids replicating rows that never change.

The tree replicates rows once per level. Sums and non-overlapping spans do not need it: their change
events are sorted together with the points, and a running value is computed at each point. In those
functions, points are identified by ``call_id``, a moment is any integer, and a null moment sorts
before all changes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    shiftright,
    struct,
    when,
)

from stowbook.plans.combine import repartition_evenly, union_by_name
from stowbook.plans.ordered import preceding
from stowbook.plans.scratch import materialize


class Timeline:
    """A segment tree over the moments from 0 to ``last``.

    *Points* are distinct rows with a ``moment``. *Spans* are rows valid over the half-open interval
    ``[since, until)``; a null endpoint is unbounded.
    """

    def __init__(self, last: int):
        self._levels = range(last.bit_length() + 1)
        self._n_leaves = 1 << last.bit_length()

    def tiles(self, spans: DataFrame) -> DataFrame:
        """Explode each span into one row per covering ``node``, at most two per level."""
        start_leaf = coalesce("since", lit(0)).cast("bigint") + self._n_leaves
        end_leaf = (
            coalesce("until", lit(self._n_leaves)).cast("bigint") + self._n_leaves
        )
        levels = when(is_unbounded_span(), lit([self._levels[-1]])).otherwise(
            lit([*self._levels])
        )
        # Take each level's first and last node within the span, but only if its sibling is outside.
        low = _ancestor(start_leaf - 1, col("level")) + 1
        high = _ancestor(end_leaf, col("level")) - 1
        boundary_nodes = array(when(low % 2 == 1, low), when(high % 2 == 0, high))
        return (
            spans.withColumn("level", explode(levels))
            .filter(low <= high)
            .withColumn("node", explode(boundary_nodes))
            .filter("node IS NOT NULL")
            .drop("since", "until", "level")
        )

    def paths(self, points: DataFrame) -> DataFrame:
        """Explode each point into one row per ``node`` on the path from its leaf to the root."""
        leaf = col("moment").cast("bigint") + self._n_leaves
        nodes = array(*[shiftright(leaf, level) for level in self._levels])
        return points.withColumn("node", explode(nodes))

    def matches(
        self, points: DataFrame, spans: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        """Join each point to every span that has the same key and contains it."""
        return (
            self.paths(points).join(self.tiles(spans), [*key_cols, "node"]).drop("node")
        )


def is_unbounded_span() -> Column:
    """Return a predicate that is true for spans with neither a start nor an end."""
    return isnull("since") & isnull("until")


def compress_timeline(
    points: DataFrame, spans: DataFrame, key_cols: Sequence[str]
) -> tuple[Timeline, DataFrame, DataFrame]:
    """Return a timeline, the points and the distinct spans after per-key coordinate compression.

    Time is replaced by the rank among a key's points, so the number of nodes that cover a span
    depends only on the number of points with the same key.
    """
    endpoints = spans.withColumn("moment", explode(array("since", "until"))).dropna(
        subset="moment"
    )
    is_point = isnotnull("call_id")
    events = materialize(union_by_name([endpoints, points]))
    ranked = materialize(
        preceding(
            events, key_cols, ["moment", "call_id"], {"tick": is_point.cast("int")}
        )
    )
    points = (
        ranked.filter(is_point).withColumn("moment", col("tick")).select(points.columns)
    )
    # Round an unbounded end up to a power of two, so that it needs no extra nodes.
    compressed_bounds = {
        "since": expr("nullif(first, 0)"),
        "until": expr(
            "CASE WHEN stop < count THEN stop"
            " WHEN first > 0 THEN shiftleft(1L, length(bin(count - 1))) END"
        ),
    }
    bounded_spans = (
        ranked.filter(~is_point)
        .groupBy(spans.columns)
        .agg(
            expr("max(if(moment = since, tick, 0)) AS first"),
            expr("max(if(moment = until, tick, NULL)) AS stop"),
        )
        .join(
            repartition_evenly(points.groupBy(*key_cols).count()),
            list(key_cols) or None,
        )
        .filter("first < coalesce(stop, count)")
        .withColumns(compressed_bounds)
        .select(spans.columns)
    )
    timeline = Timeline(points.agg(F.max("moment")).first()[0] or 0)
    return (
        timeline,
        points,
        union_by_name([spans.filter(is_unbounded_span()), bounded_spans]),
    )


def sum_spans_at_points(
    points: DataFrame,
    spans: DataFrame,
    key_cols: Sequence[str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Return each point with ``sums`` over the same-key spans that contain it, or 0 if none do.

    A span must not end before it starts.
    """
    endpoints = expr(
        "array(struct(since AS moment, 1 AS sign), struct(until AS moment, -1 AS sign))"
    )
    deltas = (
        spans.select("*", inline(endpoints))
        .filter("sign > 0 OR moment IS NOT NULL")
        .groupBy(*key_cols, "moment")
        .agg(
            *[
                F.sum(col("sign") * value).alias(f"{name}_step")
                for name, value in sums.items()
            ]
        )
    )
    delta_cols = {name: col(f"{name}_step") for name in sums}
    totals = preceding(
        materialize(union_by_name([deltas, points])),
        key_cols,
        ["moment", "call_id"],
        delta_cols,
    )
    return totals.filter("call_id IS NOT NULL").select(*points.columns, *sums)


def join_as_of(
    points: DataFrame, spans: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Join each point to the same-key span that contains it. A key's spans must not overlap."""
    value_cols = [
        name for name in spans.columns if name not in (*key_cols, "since", "until")
    ]
    span = struct(*value_cols, "until").alias("span")
    events = union_by_name(
        [spans.select(*key_cols, col("since").alias("moment"), span), points]
    )
    return (
        preceding(
            events, key_cols, ["moment", "call_id"], latest={"latest": col("span")}
        )
        .filter("call_id IS NOT NULL AND latest IS NOT NULL")
        .filter("(latest.until <= moment) IS NOT TRUE")
        .select(*points.columns, *[f"latest.{name}" for name in value_cols])
    )


def _ancestor(node: Column, levels_up: Column) -> Column:
    """Return a node's ancestor. The root is 1; node ``n`` has children ``2n`` and ``2n + 1``."""
    return call_function("shiftright", node, levels_up)
