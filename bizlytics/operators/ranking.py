"""Ranking with ties, modal items and as-of lookups that keep ties.

Rank filters use ``dense_rank``/``row_number`` followed by a ``<= n`` filter, which Catalyst turns
into a per-group limit evaluated on both sides of the shuffle, so even a very large group sends
at most ``n`` rows (plus ties) per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _cols(xs):
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def top_per_group(df: DataFrame, keys, order_by, n: int = 1, ties: bool = True) -> DataFrame:
    """Rows ranked ``<= n`` within each key group.

    With ``ties`` rows of equal order values share a rank (``dense_rank``), so every row tied for
    the last kept rank is kept; without, ``row_number`` keeps exactly ``n`` rows per group (the
    order should then be total to be deterministic).
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(*_cols(order_by))
    rank = (F.dense_rank() if ties else F.row_number()).over(w)
    return df.withColumn("_rank", rank).filter(F.col("_rank") <= n).drop("_rank")


def keep_global_max(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` equals the maximum over the whole frame (ties kept).

    The maximum is computed as a distributed aggregate and used as a scalar subquery, so no row
    is gathered into a single task.
    """
    top = df.select(F.max(col)).scalar()
    return df.filter(F.col(col) == top)


def top_k(df: DataFrame, order_by, k: int = 1) -> DataFrame:
    """Global top-k by a total order (a per-partition top-k merged on one task)."""
    return df.orderBy(*_cols(order_by)).limit(k)


def most_frequent(df: DataFrame, keys, item, count_col: str = "cnt") -> DataFrame:
    """The most frequent values of ``item`` per key group with their counts, ties kept.

    Counting is a partial aggregation, so the ranking only sees one row per (key, item).
    Without keys the modal items of the whole frame are returned.
    """
    keys = list(keys)
    counts = df.groupBy(*keys, item).agg(F.count(F.lit(1)).alias(count_col))
    if not keys:
        return keep_global_max(counts, count_col)
    return top_per_group(counts, keys, [F.col(count_col).desc()], n=1, ties=True)


def nearest_events(events: DataFrame, anchors: DataFrame, key: str, ts: str, anchor_ts: str,
                   direction: str = "forward", inclusive: bool = False) -> DataFrame:
    """As-of lookup that keeps ties: every event at each key's nearest time past its anchor.

    ``direction='forward'`` takes the earliest event time after the anchor, ``'backward'`` the
    latest before it (strictly, unless ``inclusive``). Events carry any other columns, which are
    returned unchanged for all rows at the chosen time, together with the anchor columns.

    Only the distinct (key, time) pairs are joined to the anchors, so a key with many events at
    one time does not enlarge the search; the final equi-join on (key, time) spreads a busy key
    across its distinct times.
    """
    times = events.select(key, ts).distinct()
    a = anchors
    if direction == "forward":
        cond = F.col(ts) >= F.col(anchor_ts) if inclusive else F.col(ts) > F.col(anchor_ts)
        pick = F.min(ts)
    elif direction == "backward":
        cond = F.col(ts) <= F.col(anchor_ts) if inclusive else F.col(ts) < F.col(anchor_ts)
        pick = F.max(ts)
    else:
        raise ValueError("direction must be 'forward' or 'backward'")
    nearest = (times.join(a, key).filter(cond)
                    .groupBy(key).agg(pick.alias(ts)))
    return events.join(nearest, [key, ts]).join(a, key)


def split_by_anchor(events: DataFrame, anchors: DataFrame, key: str, ts: str, anchor_ts: str, measures,
                    unanchored: str = "before") -> DataFrame:
    """Per key, each measure summed over rows before and from its anchor date.

    ``measures`` maps a name to a Column over the events; the result has ``<name>_before``
    (rows with ts before the anchor, and rows of keys without an anchor when ``unanchored`` is
    'before') and ``<name>_after`` (rows on or after the anchor), both null when no row falls
    on that side. ``unanchored='drop'`` leaves keys without an anchor out. Reduce ``events`` to
    one row per (key, ts) first where possible, so a busy key joins as at most one row per day.
    """
    if unanchored not in ("before", "drop"):
        raise ValueError("unanchored must be 'before' or 'drop'")
    joined = events.join(anchors.select(key, anchor_ts), key, "left" if unanchored == "before" else "inner")
    before = F.col(anchor_ts).isNull() | (F.col(ts) < F.col(anchor_ts))
    after = F.col(ts) >= F.col(anchor_ts)
    aggs = []
    for name, m in measures.items():
        aggs += [F.sum(F.when(before, m)).alias(f"{name}_before"), F.sum(F.when(after, m)).alias(f"{name}_after")]
    return joined.groupBy(key).agg(*aggs)
