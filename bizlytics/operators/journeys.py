"""Per-entity event logs: first transitions, state at a cut-off, and pairs of states.

Pair statistics never materialize the pairs: events are first counted per (entity, date,
state), then running sums over dates give, for every date of one state, how many earlier (or
nearby) rows of the other state exist. The work per entity is bounded by its distinct dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_states(df: DataFrame, key: str, ts: str, state: str, n: int = 2, repeats: bool = True) -> DataFrame:
    """Each entity's first ``n`` states in (ts, state) order, as columns state_1 .. state_n.

    Rows are numbered with ``row_number`` (or ``dense_rank`` when ``repeats`` is False, so rows
    equal in (ts, state) take one position, as if deduplicated first) and filtered to ``<= n``,
    which Spark evaluates as a per-group limit before and after the shuffle. Missing positions
    are null.
    """
    w = Window.partitionBy(key).orderBy(F.col(ts), F.col(state))
    number = F.row_number() if repeats else F.dense_rank()
    firsts = df.withColumn("_rn", number.over(w)).filter(F.col("_rn") <= n)
    return firsts.groupBy(key).agg(*[
        F.max(F.when(F.col("_rn") == i, F.col(state))).alias(f"state_{i}") for i in range(1, n + 1)])


def first_and_next_other(df: DataFrame, key: str, ts: str, state: str, skip_state) -> DataFrame:
    """Each entity's first state and its first later state that differs from ``skip_state``.

    Both come from one aggregation (a minimum over (ts, state) pairs), with no window: if the
    first row has ``skip_state``, every row of another state comes later in (ts, state) order.
    """
    first = F.min(F.struct(F.col(ts).alias("t"), F.col(state).alias("s")))
    nxt = F.min(F.when(F.col(state) != F.lit(skip_state), F.struct(F.col(ts).alias("t"), F.col(state).alias("s"))))
    return (df.groupBy(key).agg(first.alias("_f"), nxt.alias("_x"))
              .select(key, F.col("_f.s").alias("first_state"), F.col("_f.t").alias("first_ts"),
                      F.col("_x.s").alias("next_state"), F.col("_x.t").alias("next_ts")))


def state_as_of(df: DataFrame, key: str, ts: str, state: str, at) -> DataFrame:
    """Each entity's latest row on or before ``at`` by (ts, state): key, ts, state.

    One aggregation (maximum of (ts, state)); entities with no row by then are absent.
    """
    latest = F.max(F.struct(F.col(ts).alias("t"), F.col(state).alias("s")))
    return (df.filter(F.col(ts) <= F.lit(at)).groupBy(key).agg(latest.alias("_l"))
              .select(key, F.col("_l.t").alias(ts), F.col("_l.s").alias(state)))


def _day_counts(df: DataFrame, key: str, ts: str, state: str, src, dst) -> DataFrame:
    """(key, day, n_src, n_dst) with day as an integer day number."""
    return (df.filter(F.col(state).isin(src, dst))
              .groupBy(key, ts)
              .agg(F.count_if(F.col(state) == src).alias("n_src"),
                   F.count_if(F.col(state) == dst).alias("n_dst"))
              .withColumn("_day", F.datediff(F.col(ts), F.lit("1970-01-01").cast("date"))))


def ordered_pair_count(df: DataFrame, key: str, ts: str, state: str, src, dst) -> DataFrame:
    """Per entity, the number of (src row, dst row) pairs with the src row strictly earlier.

    Returns (key, pairs) for entities with at least one pair.
    """
    d = _day_counts(df, key, ts, state, src, dst)
    before = Window.partitionBy(key).orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    return (d.withColumn("_src_before", F.coalesce(F.sum("n_src").over(before), F.lit(0)))
             .groupBy(key).agg(F.sum(F.col("n_dst") * F.col("_src_before")).alias("pairs"))
             .filter(F.col("pairs") > 0))


def ordered_pairs(df: DataFrame, key: str, ts: str, state: str, src, dst,
                  ts_src: str = "date1", ts_dst: str = "date2") -> DataFrame:
    """Every (src row, dst row) pair of an entity with the src row strictly earlier.

    Rows are counted per (entity, date, state) before the join, and the join result is expanded
    back to one row per pair at the end, so repeated rows give repeated pairs.
    """
    a = (df.filter(F.col(state) == src).groupBy(key, ts).agg(F.count(F.lit(1)).alias("_na"))
           .withColumnRenamed(ts, ts_src))
    b = (df.filter(F.col(state) == dst).groupBy(key, ts).agg(F.count(F.lit(1)).alias("_nb"))
           .withColumnRenamed(ts, ts_dst))
    joined = a.join(b, key).filter(F.col(ts_src) < F.col(ts_dst))
    # One count after the other, so that no array is longer than the repeats of a single row.
    return (joined.withColumn("_k", F.explode(F.sequence(F.lit(1).cast("bigint"), "_na"))).drop("_k", "_na")
                  .withColumn("_k", F.explode(F.sequence(F.lit(1).cast("bigint"), "_nb"))).drop("_k", "_nb"))


def pair_gap_stats(df: DataFrame, key: str, ts: str, state: str, src, dst, buckets, other: str):
    """Statistics of ``dst date - src date`` over all (src row, dst row) pairs of each entity.

    ``buckets`` is a list of inclusive ``(lo, hi, label)`` day ranges; pairs in no range go to
    ``other`` (negative gaps included). Returns (key, label, pairs, gap_sum) rows, one per
    entity, date of a ``dst`` row and label with pairs > 0; sum them for per-entity or overall
    totals. Counts come from range frames over per-date counts, so no pair is
    materialized.
    """
    d = _day_counts(df, key, ts, state, src, dst).withColumn("_src_days", F.col("n_src") * F.col("_day"))
    whole = Window.partitionBy(key)
    d = d.withColumn("_src_all", F.sum("n_src").over(whole)).withColumn("_src_days_all", F.sum("_src_days").over(whole))
    order = Window.partitionBy(key).orderBy("_day")
    parts = []
    for i, (lo, hi, _label) in enumerate(buckets):
        frame = order.rangeBetween(-hi, -lo)  # src days in [day - hi, day - lo]
        d = (d.withColumn(f"_c{i}", F.coalesce(F.sum("n_src").over(frame), F.lit(0)))
              .withColumn(f"_s{i}", F.coalesce(F.sum("_src_days").over(frame), F.lit(0))))
        parts.append(i)
    d = d.filter(F.col("n_dst") > 0)
    rows = []
    for i, (_lo, _hi, label) in enumerate(buckets):
        rows.append(F.struct(F.lit(label).alias("label"),
                             (F.col("n_dst") * F.col(f"_c{i}")).alias("pairs"),
                             (F.col("n_dst") * (F.col(f"_c{i}") * F.col("_day") - F.col(f"_s{i}"))).alias("gap_sum")))
    c_in = sum((F.col(f"_c{i}") for i in parts), F.lit(0))
    s_in = sum((F.col(f"_s{i}") for i in parts), F.lit(0))
    c_out = F.col("_src_all") - c_in
    s_out = F.col("_src_days_all") - s_in
    rows.append(F.struct(F.lit(other).alias("label"), (F.col("n_dst") * c_out).alias("pairs"),
                         (F.col("n_dst") * (c_out * F.col("_day") - s_out)).alias("gap_sum")))
    return (d.select(key, F.explode(F.array(*rows)).alias("_r"))
             .select(key, "_r.label", "_r.pairs", "_r.gap_sum")
             .filter(F.col("pairs") > 0))


def pair_gap_totals(df: DataFrame, key: str, ts: str, state: str, src, dst) -> DataFrame:
    """Per entity, the number of (src, dst) row pairs and the sum of their day gaps.

    Algebraic: with n_s, S_s and n_d, S_d the counts and day sums of each state, there are
    n_s * n_d pairs whose gaps sum to n_s * S_d - n_d * S_s.
    """
    day = F.datediff(F.col(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    per = (df.filter(F.col(state).isin(src, dst)).groupBy(key)
             .agg(F.count_if(F.col(state) == src).alias("_ns"),
                  F.sum(F.when(F.col(state) == src, day)).alias("_ss"),
                  F.count_if(F.col(state) == dst).alias("_nd"),
                  F.sum(F.when(F.col(state) == dst, day)).alias("_sd")))
    return per.select(key, (F.col("_ns") * F.col("_nd")).alias("pairs"),
                      (F.col("_ns") * F.coalesce(F.col("_sd"), F.lit(0))
                       - F.col("_nd") * F.coalesce(F.col("_ss"), F.lit(0))).alias("gap_sum"))


def states_at_month_ends(df: DataFrame, key: str, ts: str, state: str, last_month) -> DataFrame:
    """Each entity's state at every month end from its first row's month to ``last_month``.

    A row is current from its ``ts`` until the entity's next row in (ts, state) order, so the
    state at a month end is that of the latest row on or before it. Each row is expanded only
    over the month ends it spans (one window by entity, no calendar join), so rows that are
    replaced within their month, exact repeats included, produce nothing. ``last_month`` is a
    month start (a date or a Column). Returns key, month_end, state.
    """
    w = Window.partitionBy(key).orderBy(F.col(ts), F.col(state))
    spans = df.select(key, ts, state, F.lead(ts).over(w).alias("_next"))
    first = F.trunc(F.col(ts), "month")
    # the last month end strictly before the next row falls in the month before that row's month
    last = F.coalesce(F.trunc(F.add_months(F.col("_next"), -1), "month"), F.lit(last_month))
    months = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))) \
        .otherwise(F.array().cast("array<date>"))
    return spans.select(key, state, F.explode(months).alias("_m")) \
                .select(key, F.last_day("_m").alias("month_end"), state)


def month_closing_states(df: DataFrame, key: str, ts: str, state: str) -> DataFrame:
    """Each entity's state at the end of every month in which it has rows: key, month_start, state.

    Between these months a state stays as it is, so changes per month need no rows for idle months.
    """
    latest = F.max(F.struct(F.col(ts).alias("t"), F.col(state).alias("s")))
    return (df.groupBy(key, F.trunc(F.col(ts), "month").alias("month_start")).agg(latest.alias("_l"))
              .select(key, "month_start", F.col("_l.s").alias(state)))
