"""Neobank study: node allocation intervals and the transaction ledger.

``customer_nodes`` holds inclusive validity intervals per customer (``9999-12-31`` marks the
open one); ``customer_transactions`` is a ledger of unsigned amounts whose sign comes from the
type, with no transaction id and no time of day, so identical rows are separate transactions.

One business account holds a large share of all ledger rows. Every balance is therefore built
from per-(customer, day) or per-(customer, month) nets produced by partial aggregation before
any window runs, and percentiles are computed from per-(region, length) counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlytics.functions.numbers import percent_rounded, percent_truncated
from bizlytics.operators.calendar import month_calendar
from bizlytics.operators.intervals import coverage
from bizlytics.operators.ledger import (active_months, balance_segments, daily_balances, fill_months, held, monthly_totals, once,
                                        period_growth, running_net, signed_amount, trailing_mean_by_month, trailing_mean_entries)
from bizlytics.operators.metrics import duration_stats, qualifying_entities
from bizlytics.operators.parts import parts_for
from bizlytics.sources.catalog import store_tables, table_counts
from bizlytics.sources.tables import read_tables

TABLES = ("customer_nodes", "customer_transactions")
NAMESPACE = "bank"
OPEN_END = dt.date(9999, 12, 31)
PERCENTILES = {"p_50": 0.5, "p_80": 0.8, "p_95": 0.95}
APPROX_ACCURACY = 10000
APPROX_RSD = 0.01
# Ways to size a customer's monthly data.
OPTIONS = ("prior_month", "trailing_avg", "realtime")


class Bank:
    def __init__(self, customer_nodes: DataFrame, customer_transactions: DataFrame):
        self.customer_nodes = customer_nodes
        self.customer_transactions = customer_transactions
        self._daily = None
        self._node_parts = None

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Bank":
        return cls(**read_tables(spark, data_dir, TABLES))

    # -- nodes -----------------------------------------------------------------------------
    def _nodes_by_customer(self) -> DataFrame:
        if self._node_parts is None:
            self._node_parts = parts_for(self.customer_nodes)
        return self.customer_nodes.repartition(self._node_parts, "customer_id")

    def unique_nodes(self) -> DataFrame:
        return self.customer_nodes.agg(F.count_distinct("node_id").alias("unique_nodes"))

    def region_nodes(self) -> DataFrame:
        return self.customer_nodes.groupBy("region_id").agg(F.count_distinct("node_id").alias("nodes"))

    def region_customers(self) -> DataFrame:
        return self.customer_nodes.groupBy("region_id").agg(F.count_distinct("customer_id").alias("customers"))

    def region_customers_approx(self, rsd: float = APPROX_RSD) -> DataFrame:
        return (self.customer_nodes.groupBy("region_id")
                    .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers")))

    def _closed(self) -> DataFrame:
        n = self.customer_nodes
        return (n.filter(F.col("end_date").isNotNull() & (F.col("end_date") != F.lit(OPEN_END)))
                 .withColumn("length", F.datediff("end_date", "start_date")))

    def avg_reallocation(self) -> DataFrame:
        return self._closed().agg(F.avg("length").cast("double").alias("reallocation_days"))

    @staticmethod
    def _length_stats(rows: DataFrame) -> DataFrame:
        s = duration_stats(rows, ["region_id"], "start_date", "end_date", OPEN_END, PERCENTILES)
        return s.select("region_id", F.col("mean_days").alias("avg_days"),
                        *[F.col(k).cast("int").alias(k) for k in PERCENTILES])

    def reallocation_stats(self) -> DataFrame:
        """Per region: mean and discrete percentiles of closed row lengths, every row counted."""
        return self._length_stats(self.customer_nodes)

    def stays(self, numbered: bool = False) -> DataFrame:
        """Stays on one node: exact repeats dropped, consecutive rows on the same node merged.

        With ``numbered`` the stays keep ``stay_no``, 1 for a customer's first stay.

        One exchange by customer serves the whole job: exact repeats are adjacent in the window's
        order and are dropped by comparing each row with the previous one, the stays are numbered
        by a running sum over the same window, and the final grouping by (customer, stay) reuses
        the partitioning.
        """
        cols = ["start_date", "end_date", "node_id", "region_id"]
        # (start, end, node, region) is a total order even when conflicting rows share dates
        w = Window.partitionBy("customer_id").orderBy(*cols)
        same = [F.lag(c).over(w).eqNullSafe(F.col(c)) for c in cols]
        repeat = same[0] & same[1] & same[2] & same[3]
        n = self._nodes_by_customer().withColumn("_repeat", repeat).filter(~F.col("_repeat"))
        new_stay = F.coalesce(F.lag("node_id").over(w) != F.col("node_id"), F.lit(True)).cast("int")
        run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        n = n.withColumn("_new", new_stay).withColumn("_stay", F.sum("_new").over(run))
        stays = (n.groupBy("customer_id", "_stay")
                  .agg(F.min("region_id").alias("region_id"), F.min("node_id").alias("node_id"),
                       F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date")))
        return stays.withColumnRenamed("_stay", "stay_no") if numbered else stays.drop("_stay")

    def node_moves(self) -> DataFrame:
        """Per region and month: moves of customers to a different node, and the customers moved.

        A move is the start of every stay after a customer's first; it counts in the month and
        region of the new stay. Everything after the one exchange of ``stays`` is a partial
        aggregation.
        """
        moves = self.stays(numbered=True).filter(F.col("stay_no") > 1)
        return (moves.groupBy("region_id", F.trunc("start_date", "month").alias("month_start"))
                     .agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("customer_id").alias("customers")))

    def reallocation_stats_by_stay(self) -> DataFrame:
        """Per region: mean and percentiles of the days customers stay on a node before moving."""
        return self._length_stats(self.stays())

    def reallocation_percentiles_approx(self, accuracy: int = APPROX_ACCURACY) -> DataFrame:
        ps = F.array(*[F.lit(p) for p in PERCENTILES.values()])
        q = self._closed().groupBy("region_id").agg(F.percentile_approx("length", ps, accuracy).alias("_q"))
        return q.select("region_id", *[F.col("_q")[i].cast("int").alias(k) for i, k in enumerate(PERCENTILES)])

    def node_overlaps(self) -> DataFrame:
        """Periods in which a customer is on several nodes at once, or on none between their first and last day."""
        periods = coverage(self._nodes_by_customer(), "customer_id", ["region_id", "node_id"], "start_date", "end_date")
        return periods.filter(F.col("covering") != 1).withColumnRenamed("covering", "nodes")

    # -- ledger summaries ------------------------------------------------------------------
    def _signed(self):
        return signed_amount("txn_type", "txn_amount")

    def txn_summary(self) -> DataFrame:
        return (self.customer_transactions.groupBy("txn_type")
                    .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("txn_amount").cast("bigint").alias("total_amount")))

    def avg_deposits_per_day(self) -> DataFrame:
        daily = (self.customer_transactions.filter(F.col("txn_type") == "deposit")
                     .groupBy("txn_date").agg(F.count(F.lit(1)).alias("n")))
        return daily.agg(F.avg("n").cast("double").alias("avg_deposit_count"))

    def avg_deposits(self) -> DataFrame:
        per = (self.customer_transactions.filter(F.col("txn_type") == "deposit")
                   .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.sum("txn_amount").alias("amt")))
        return per.agg(F.avg("n").cast("double").alias("avg_deposit_count"),
                       F.avg("amt").cast("double").alias("avg_deposit_amount"))

    def active_by_month_number(self) -> DataFrame:
        """Customers per month number (years merged) with two or more rows of any type."""
        q = qualifying_entities(self.customer_transactions, "customer_id", F.month("txn_date"),
                                {"n": F.lit(True)}, F.col("n") >= 2)
        return q.select(F.col("_period").alias("month"), "customers")

    def active_customers(self, min_deposits: int = 2, min_debits: int = 1) -> DataFrame:
        """Customers per calendar month with ``min_deposits`` deposits and ``min_debits`` debits."""
        q = qualifying_entities(self.customer_transactions, "customer_id", F.trunc("txn_date", "month"),
                                {"dep": F.col("txn_type") == "deposit",
                                 "deb": F.col("txn_type").isin("purchase", "withdrawal")},
                                (F.col("dep") >= min_deposits) & (F.col("deb") >= min_debits))
        return q.select(F.col("_period").alias("month_start"), "customers")

    # -- balances --------------------------------------------------------------------------
    def closing_by_month_number(self) -> DataFrame:
        """Running balance over month numbers 1..12 with activity, years merged."""
        per = (self.customer_transactions.groupBy("customer_id", F.month("txn_date").alias("txn_month"))
                   .agg(F.sum(self._signed()).alias("net")))
        return running_net(per, "customer_id", "txn_month").select(
            "customer_id", F.col("txn_month").cast("int"), F.col("closing_balance").cast("bigint"))

    def _last_month(self):
        return self.customer_transactions.select(F.max(F.trunc("txn_date", "month"))).scalar()

    def _first_month(self):
        return self.customer_transactions.select(F.min(F.trunc("txn_date", "month"))).scalar()

    def _second_month(self):
        """The second month with transactions; null if there is none."""
        month = F.trunc("txn_date", "month")
        return self.customer_transactions.filter(month > self._first_month()).select(F.min(month)).scalar()

    def month_end_balances(self) -> DataFrame:
        """Balance at every month end from each customer's first month to the table's last."""
        return fill_months(self.daily_balances(), "customer_id", "txn_date", self._last_month())

    def closing_balance(self) -> DataFrame:
        return self.month_end_balances().select("customer_id", "month_start",
                                                F.col("closing_balance").cast("bigint"))

    def growth_by_month_number(self) -> DataFrame:
        c = self.closing_by_month_number()
        c = period_growth(c, "customer_id", "txn_month", "closing_balance", default=0)
        flagged = c.withColumn("_f", F.col("closing_balance") * 100 > F.col("prev") * 105)
        a = flagged.agg(F.count_if("_f").alias("f"), F.count_distinct("customer_id").alias("c"))
        return a.select(percent_truncated("f", "c").alias("percentage"))

    def balance_growth(self, threshold_pct: int = 5) -> DataFrame:
        # a balance never rises in an idle month
        m = active_months(self.daily_balances(), "customer_id", "txn_date")
        prev = F.col("opening_balance")
        rise = (F.col("closing_balance") - prev) * 100 > F.abs(prev) * threshold_pct
        per = (m.withColumn("_r", F.coalesce(rise, F.lit(False)))
                .groupBy("customer_id").agg(F.max(F.col("_r").cast("int")).alias("r")))
        a = per.agg(F.sum("r").cast("bigint").alias("increased_customers"),
                    F.count(F.lit(1)).alias("total_customers"))
        return a.select("increased_customers", "total_customers",
                        percent_rounded("increased_customers", "total_customers", 2).alias("percentage"))

    def use_daily(self, days: DataFrame) -> "Bank":
        """Answer from stored ``daily_balances()``, so that a report adds up the ledger once for all balances."""
        self._daily = days
        return self

    def daily_balances(self) -> DataFrame:
        if self._daily is not None:
            return self._daily
        return daily_balances(self.customer_transactions, "customer_id", "txn_date", self._signed())

    def running_balance(self) -> DataFrame:
        return self.daily_balances().select("customer_id", "txn_date", F.col("balance").cast("bigint"))

    def balance_stats(self) -> DataFrame:
        return (self.daily_balances().groupBy("customer_id")
                    .agg(F.min("balance").cast("bigint").alias("min_balance"),
                         F.avg("balance").cast("double").alias("avg_balance"),
                         F.max("balance").cast("bigint").alias("max_balance")))

    # -- data allocation options -------------------------------------------------------------
    # Totals add up changes of balances, so a customer without transactions for years costs nothing.
    def _allocation_months(self) -> DataFrame:
        """All months from the second one with transactions to the last."""
        return month_calendar(self.customer_transactions, "txn_date").filter(F.col("month_start") >= self._second_month())

    def allocation_prior_month(self) -> DataFrame:
        """Per month: sum over customers of the previous month's closing balance, floored at 0."""
        m = active_months(self.daily_balances(), "customer_id", "txn_date").filter("closing_balance > 0")
        entries = m.select(F.inline(F.array(*held(F.col("closing_balance"), F.add_months("month_start", 1), F.add_months("next_month", 1)))))
        return monthly_totals(entries, self._allocation_months()).select("month_start", F.col("total").cast("bigint").alias("allocation"))

    def allocation_realtime(self) -> DataFrame:
        """Per month: sum over customers of their peak balance in the month, floored at 0."""
        m = active_months(self.daily_balances(), "customer_id", "txn_date")
        closing = F.greatest("closing_balance", F.lit(0))
        entries = m.select(F.inline(F.array(once(F.greatest("peak_balance", F.lit(0)), F.col("month_start")),
                                            *held(closing, F.add_months("month_start", 1), F.col("next_month")))))
        return monthly_totals(entries, month_calendar(self.customer_transactions, "txn_date")).select(
            "month_start", F.col("total").cast("bigint").alias("allocation"))

    def allocation_trailing_avg(self, lookback: int = 30) -> DataFrame:
        """Per month: sum over customers of their mean balance in the 30 days before the month."""
        second, last = self._second_month(), self._last_month()
        segs = balance_segments(self.daily_balances(), "customer_id", "txn_date", F.date_sub(F.lit(last), 1))
        entries = trailing_mean_entries(segs, "customer_id", second, last, lookback)
        return monthly_totals(entries, self._allocation_months()).select("month_start", F.col("total").alias("allocation"))

    def allocation_experiment(self, lookback: int = 30) -> DataFrame:
        """Each customer's monthly data under the one allocation option that they are tried with.

        A hash of the customer's id picks the option, so it stays the same whatever else is in the table. Each option is
        computed for its own customers only. The result lists every month, from the one after a customer's first transactions.
        """
        def customers_of(option: str) -> Column:
            return F.pmod(F.xxhash64("customer_id", F.lit("allocation")), F.lit(len(OPTIONS))) == OPTIONS.index(option)

        def result(rows: DataFrame, option: str, month: Column, amount: Column) -> DataFrame:
            return rows.select("customer_id", month.alias("month_start"), F.lit(option).alias("option"),
                               F.greatest(amount.cast("double"), F.lit(0.0)).alias("allocation"))

        days, last = self.daily_balances(), self._last_month()
        months = fill_months(days.filter(~customers_of("trailing_avg")), "customer_id", "txn_date", last)
        prior = result(months.filter(customers_of("prior_month")), "prior_month", F.add_months("month_start", 1), F.col("closing_balance"))
        peaks = result(months.filter(customers_of("realtime") & F.col("opening_balance").isNotNull()), "realtime", F.col("month_start"), F.col("peak_balance"))
        segs = balance_segments(days.filter(customers_of("trailing_avg")), "customer_id", "txn_date", F.date_sub(F.lit(last), 1))
        means = trailing_mean_by_month(segs, "customer_id", self._second_month(), last, lookback)
        return (prior.filter(F.col("month_start") <= last).unionByName(peaks)
                     .unionByName(result(means, "trailing_avg", F.col("month_start"), F.col("mean_balance"))))

    def node_storage(self) -> DataFrame:
        """Per month's end and node: its customers and the data they get, their balance floored at 0.

        Node rows are expanded over the month ends they cover within the ledger's months, so the join is on
        (customer, month) and needs no range condition.
        """
        first, last = self._first_month(), self._last_month()
        ends_month = F.col("end_date") == F.last_day("end_date")
        lo = F.greatest(F.trunc("start_date", "month"), first)
        hi = F.least(F.trunc(F.when(ends_month, F.col("end_date")).otherwise(F.add_months("end_date", -1)), "month"), last)
        months = F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH")))
        homes = self.customer_nodes.select("customer_id", "region_id", "node_id", F.explode(months).alias("month_start")).distinct()
        return (self.month_end_balances().join(homes, ["customer_id", "month_start"])
                    .groupBy("month_start", "region_id", "node_id")
                    .agg(F.count(F.lit(1)).alias("customers"),
                         F.sum(F.greatest(F.col("closing_balance"), F.lit(0))).cast("bigint").alias("allocation")))

    def answers(self) -> dict[str, DataFrame]:
        return {
            "bank_unique_nodes": self.unique_nodes(),
            "bank_region_nodes": self.region_nodes(),
            "bank_region_customers": self.region_customers(),
            "bank_region_customers_approx": self.region_customers_approx(),
            "bank_avg_reallocation": self.avg_reallocation(),
            "bank_reallocation_stats": self.reallocation_stats(),
            "bank_reallocation_stats_fixed": self.reallocation_stats_by_stay(),
            "bank_reallocation_percentiles_approx": self.reallocation_percentiles_approx(),
            "bank_node_moves": self.node_moves(),
            "bank_txn_summary": self.txn_summary(),
            "bank_avg_deposits": self.avg_deposits_per_day(),
            "bank_avg_deposits_fixed": self.avg_deposits(),
            "bank_active_customers": self.active_by_month_number(),
            "bank_active_customers_fixed": self.active_customers(),
            "bank_closing_balance": self.closing_by_month_number(),
            "bank_closing_balance_fixed": self.closing_balance(),
            "bank_balance_growth": self.growth_by_month_number(),
            "bank_balance_growth_fixed": self.balance_growth(),
            "bank_running_balance": self.running_balance(),
            "bank_balance_stats": self.balance_stats(),
            "bank_allocation_prior_month": self.allocation_prior_month(),
            "bank_allocation_trailing_avg": self.allocation_trailing_avg(),
            "bank_allocation_realtime": self.allocation_realtime(),
            "bank_allocation_experiment": self.allocation_experiment(),
            "bank_node_storage": self.node_storage(),
            "bank_node_overlaps": self.node_overlaps(),
        }


# -- entry points: (spark, data_dir) -> DataFrame ----------------------------------------------
def load(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    """Store node allocations and the ledger, as read, in ``namespace``; row count per table."""
    return table_counts(store_tables(read_tables(spark, data_dir, TABLES), namespace))


def from_namespace(spark: SparkSession, namespace: str = NAMESPACE) -> Bank:
    return Bank(*(spark.table(f"`{namespace}`.`{t}`") for t in TABLES))


def unique_nodes(spark, data_dir):
    return Bank.read(spark, data_dir).unique_nodes()


def region_nodes(spark, data_dir):
    return Bank.read(spark, data_dir).region_nodes()


def region_customers(spark, data_dir):
    return Bank.read(spark, data_dir).region_customers()


def region_customers_approx(spark, data_dir):
    return Bank.read(spark, data_dir).region_customers_approx()


def avg_reallocation(spark, data_dir):
    return Bank.read(spark, data_dir).avg_reallocation()


def reallocation_stats(spark, data_dir):
    return Bank.read(spark, data_dir).reallocation_stats()


def reallocation_stats_by_stay(spark, data_dir):
    return Bank.read(spark, data_dir).reallocation_stats_by_stay()


def reallocation_percentiles_approx(spark, data_dir):
    return Bank.read(spark, data_dir).reallocation_percentiles_approx()


def node_moves(spark, data_dir):
    return Bank.read(spark, data_dir).node_moves()


def txn_summary(spark, data_dir):
    return Bank.read(spark, data_dir).txn_summary()


def avg_deposits_per_day(spark, data_dir):
    return Bank.read(spark, data_dir).avg_deposits_per_day()


def avg_deposits(spark, data_dir):
    return Bank.read(spark, data_dir).avg_deposits()


def active_by_month_number(spark, data_dir):
    return Bank.read(spark, data_dir).active_by_month_number()


def active_customers(spark, data_dir):
    return Bank.read(spark, data_dir).active_customers()


def closing_by_month_number(spark, data_dir):
    return Bank.read(spark, data_dir).closing_by_month_number()


def closing_balance(spark, data_dir):
    return Bank.read(spark, data_dir).closing_balance()


def growth_by_month_number(spark, data_dir):
    return Bank.read(spark, data_dir).growth_by_month_number()


def balance_growth(spark, data_dir):
    return Bank.read(spark, data_dir).balance_growth()


def running_balance(spark, data_dir):
    return Bank.read(spark, data_dir).running_balance()


def balance_stats(spark, data_dir):
    return Bank.read(spark, data_dir).balance_stats()


def allocation_prior_month(spark, data_dir):
    return Bank.read(spark, data_dir).allocation_prior_month()


def allocation_trailing_avg(spark, data_dir):
    return Bank.read(spark, data_dir).allocation_trailing_avg()


def allocation_realtime(spark, data_dir):
    return Bank.read(spark, data_dir).allocation_realtime()


def node_storage(spark, data_dir):
    return Bank.read(spark, data_dir).node_storage()


def node_overlaps(spark, data_dir):
    return Bank.read(spark, data_dir).node_overlaps()


def allocation_experiment(spark, data_dir):
    return Bank.read(spark, data_dir).allocation_experiment()
