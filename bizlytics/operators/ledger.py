"""Ledgers of unsigned amounts: signed flows, running balances and month-end balances.

Every balance is built from per-(entity, day) or per-(entity, month) net flows first. The
aggregation is partial (map-side), so an entity holding a large share of all rows reaches the
window as at most one row per day, and windows stay bounded by the calendar, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Transaction types that take money out of an account; every other type adds money.
DEBIT_TYPES = ("purchase", "withdrawal")


def signed_amount(type_col: str = "txn_type", amount_col: str = "txn_amount",
                  debit_types=DEBIT_TYPES) -> Column:
    """The amount with a minus sign for debit types and a plus sign for any other type."""
    amt = F.col(amount_col).cast("bigint")
    return F.when(F.col(type_col).isin(*debit_types), -amt).otherwise(amt)


def daily_balances(txns: DataFrame, key: str, date: str, signed: Column) -> DataFrame:
    """End-of-day balance per entity and day with rows: key, date, net, balance, next_date.

    ``next_date`` is the entity's next day with rows (null for the last one).
    """
    daily = txns.groupBy(key, date).agg(F.sum(signed).alias("net"))
    w = Window.partitionBy(key).orderBy(date)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (daily.withColumn("balance", F.sum("net").over(run))
                 .withColumn("next_date", F.lead(date).over(w)))


def running_net(df: DataFrame, key: str, period: str, net: str = "net", out: str = "closing_balance") -> DataFrame:
    """Running sum of ``net`` over each entity's periods in order."""
    run = Window.partitionBy(key).orderBy(period).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(net).over(run))


def active_months(days: DataFrame, key: str, date: str) -> DataFrame:
    """Balances of the months in which an entity has rows, from its ``daily_balances``.

    Returns key, month_start, closing_balance (after the month's last day), opening_balance (the closing before, null
    in the first month), peak_balance (the largest of the opening and the end-of-day balances) and
    next_month (the entity's next month with rows). In the idle months between, the closing balance stays.
    """
    months = (days.withColumn("month_start", F.trunc(F.col(date), "month"))
                  .groupBy(key, "month_start")
                  .agg(F.max("balance").alias("_max_day"),
                       F.max_by("balance", date).alias("closing_balance")))
    months = period_growth(months, key, "month_start", "closing_balance", out_prev="opening_balance")
    return (months.withColumn("next_month", F.lead("month_start").over(Window.partitionBy(key).orderBy("month_start")))
                  .withColumn("peak_balance", F.greatest("opening_balance", "_max_day")).drop("_max_day"))


def fill_months(days: DataFrame, key: str, date: str, last_month) -> DataFrame:
    """``active_months`` of every entity with the idle months between and after them.

    Returns key, month_start, closing_balance, peak_balance and opening_balance for each month
    from the entity's first month with rows to ``last_month``. An idle month keeps its carried balance.
    Only results that list every month need this; totals per month are built by ``monthly_totals``.
    """
    months = active_months(days, key, date)
    stop = F.coalesce(F.add_months(F.col("next_month"), -1), F.lit(last_month))
    filled = months.select(
        key, "closing_balance", "peak_balance", "opening_balance",
        F.posexplode(F.sequence(F.col("month_start"), stop, F.expr("INTERVAL 1 MONTH"))).alias("_pos", "month_start"))
    active = F.col("_pos") == 0
    return filled.select(
        key, "month_start", "closing_balance",
        F.when(active, F.col("peak_balance")).otherwise(F.col("closing_balance")).alias("peak_balance"),
        F.when(active, F.col("opening_balance")).otherwise(F.col("closing_balance")).alias("opening_balance"))


def monthly_balances(txns: DataFrame, key: str, date: str, signed: Column, last_month=None) -> DataFrame:
    """Month-end balance and monthly peak per entity for every month, idle months included (see ``fill_months``).

    ``last_month`` is by default the last month with rows in the whole table.
    """
    if last_month is None:
        last_month = txns.select(F.max(F.trunc(F.col(date), "month"))).scalar()
    return fill_months(daily_balances(txns, key, date, signed), key, date, last_month)


def held(amount: Column, first_month, after) -> list[Column]:
    """Entries for ``monthly_totals``: a whole amount in all months from ``first_month`` to the one before ``after``
    (null: to the end)."""
    nothing = F.lit(0.0)
    return [F.struct(F.lit(m).cast("date").alias("month_start"), a.cast("bigint").alias("change"), nothing.alias("once"))
            for m, a in ((first_month, amount), (after, -amount))]


def once(amount: Column, month) -> Column:
    """An entry for ``monthly_totals``: an amount in one month only."""
    return F.struct(F.lit(month).cast("date").alias("month_start"), F.lit(0).cast("bigint").alias("change"), amount.cast("double").alias("once"))


def monthly_totals(entries: DataFrame, months: DataFrame) -> DataFrame:
    """Sum of all amounts that apply in each of ``months``: month_start, total.

    An amount that holds for years is two entries, not a row a month. Entries are summed per month first, so the
    running sum spans a row per calendar month.
    """
    sums = (entries.filter(F.col("month_start").isNotNull()).groupBy("month_start")
                   .agg(F.sum("change").alias("_change"), F.sum("once").alias("_once"))
                   .join(months.select("month_start", F.lit(True).alias("_listed")), "month_start", "full"))
    run = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.coalesce(F.sum("_change").over(run), F.lit(0)) + F.coalesce("_once", F.lit(0.0))
    return sums.withColumn("total", total).filter("_listed").select("month_start", "total")


def balance_segments(days: DataFrame, key: str, date: str, horizon_end) -> DataFrame:
    """Constant-balance spans: from each day with rows to the day before the next one.

    The last span of an entity ends on ``horizon_end``. Returns key, seg_start, seg_end, balance.
    """
    end = F.coalesce(F.date_sub(F.col("next_date"), 1), F.lit(horizon_end))
    return days.select(key, F.col(date).alias("seg_start"), end.alias("seg_end"), "balance")


def _touched_months(segments: DataFrame, first_month, last_month, lookback: int):
    """For each constant-balance span, the months whose look-back window it touches (``_lo`` to ``_hi``) and those whose
    window it fills (``_from`` to ``_to``), within ``first_month`` to ``last_month``."""
    start = F.trunc(F.date_add("seg_start", lookback), "month")
    filled_from = F.when(start == F.date_add("seg_start", lookback), start).otherwise(F.add_months(start, 1))
    return segments.select(
        "*", F.greatest(F.add_months(F.trunc("seg_start", "month"), 1), F.lit(first_month)).alias("_lo"),
        F.least(F.trunc(F.date_add("seg_end", lookback), "month"), F.lit(last_month)).alias("_hi"),
        F.greatest(filled_from, F.lit(first_month)).alias("_from"),
        F.least(F.trunc(F.date_add("seg_end", 1), "month"), F.lit(last_month)).alias("_to"))


def _months(lo: Column, hi: Column) -> Column:
    return F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).otherwise(F.array().cast("array<date>"))


def _weighted_means(segments: DataFrame, key: str, months: Column, lookback: int) -> DataFrame:
    exploded = segments.select(key, "seg_start", "seg_end", "balance", F.explode(months).alias("month_start"))
    win_start = F.date_sub(F.col("month_start"), lookback)
    win_end = F.date_sub(F.col("month_start"), 1)
    overlap = F.datediff(F.least(F.col("seg_end"), win_end), F.greatest(F.col("seg_start"), win_start)) + 1
    weighted = exploded.withColumn("_days", overlap).filter(F.col("_days") > 0)
    return (weighted.groupBy(key, "month_start")
                    .agg((F.sum(F.col("balance") * F.col("_days")).cast("double")
                          / F.sum("_days").cast("double")).alias("mean_balance")))


def trailing_mean_by_month(segments: DataFrame, key: str, first_month, last_month, lookback: int = 30) -> DataFrame:
    """Mean daily balance over the ``lookback`` days before each month start, per entity.

    Each constant-balance span is matched only to the months whose look-back window it overlaps,
    weighted by the days of overlap, so no daily calendar is ever expanded. Only days on which
    the balance is defined (spans) count. Months run from ``first_month`` to ``last_month``.
    Returns key, month_start, mean_balance.
    """
    s = _touched_months(segments, first_month, last_month, lookback)
    return _weighted_means(s, key, _months(F.col("_lo"), F.col("_hi")), lookback)


def trailing_mean_entries(segments: DataFrame, key: str, first_month, last_month, lookback: int = 30) -> DataFrame:
    """The positive part of ``trailing_mean_by_month`` as entries for ``monthly_totals``.

    Where a span fills the whole look-back window, the mean is its balance. These months are two entries, however
    many they are. Only the few months around a change of balance get a row per entity.
    """
    s = _touched_months(segments, first_month, last_month, lookback)
    filled = F.col("_from") <= F.col("_to")
    around = F.when(filled, F.concat(_months(F.col("_lo"), F.add_months("_from", -1)), _months(F.add_months("_to", 1), F.col("_hi")))) \
              .otherwise(_months(F.col("_lo"), F.col("_hi")))
    means = _weighted_means(s, key, around, lookback).filter("mean_balance > 0")
    kept = s.filter(filled & (F.col("balance") > 0))
    return (means.select(once(F.col("mean_balance"), F.col("month_start")).alias("_e")).select("_e.*")
                 .unionByName(kept.select(F.inline(F.array(*held(F.col("balance"), F.col("_from"), F.add_months("_to", 1)))))))


def period_growth(df: DataFrame, key: str, period: str, value: str, default=None, out_prev: str = "prev") -> DataFrame:
    """Add the entity's value at its previous period (``default`` for the first)."""
    w = Window.partitionBy(key).orderBy(period)
    prev = F.lag(value).over(w)
    if default is not None:
        prev = F.coalesce(prev, F.lit(default))
    return df.withColumn(out_prev, prev)
