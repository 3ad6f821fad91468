"""Video subscription study: a per-customer event log of plan starts.

A row starts a plan that lasts until the customer's next row. Customers may repeat a plan, come
back after churning or change plan twice on one day, and some rows are exact repeats. Order
within a customer is (start_date, plan_id). Journeys use per-customer aggregates or rank filters
evaluated as per-group limits, and pair statistics are computed from per-date counts without
materializing the pairs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizlytics.functions.dates import month_start
from bizlytics.functions.numbers import percent_rounded, percent_truncated, safe_ratio
from bizlytics.operators.calendar import month_calendar
from bizlytics.operators.journeys import (first_and_next_other, first_states, month_closing_states,
                                          ordered_pair_count, ordered_pairs, pair_gap_stats, pair_gap_totals, state_as_of,
                                          states_at_month_ends)
from bizlytics.sources.catalog import store_table, store_tables, table_counts
from bizlytics.sources.tables import read_table, read_tables

TABLES = ("subscriptions",)
NAMESPACE = "subscriptions"

# Plan ids and their names.
TRIAL, BASIC_MONTHLY, PRO_MONTHLY, PRO_ANNUAL, CHURN = 0, 1, 2, 3, 4
PLAN_NAMES = {0: "trial", 1: "basic monthly", 2: "pro monthly", 3: "pro annual", 4: "churn"}

# Day ranges of the trial-to-annual breakdown; other gaps (negative ones too) go to OTHER_PERIOD.
PERIODS = [(0, 30, "0-30 days"), (31, 60, "31-60 days"), (61, 90, "61-90 days"), (91, 120, "91-120 days")]
OTHER_PERIOD = "121+ days"

YEAR_START, YEAR_END = dt.date(2020, 1, 1), dt.date(2020, 12, 31)
SNAPSHOT_DATE = dt.date(2020, 12, 31)
SINCE = dt.date(2021, 1, 1)

MONTHLY_PLANS = (BASIC_MONTHLY, PRO_MONTHLY)
PAID_PLANS = (BASIC_MONTHLY, PRO_MONTHLY, PRO_ANNUAL)

# The churn forecast looks this many days ahead and groups customers by the 30-day periods they have
# been on their plan; those past the last period form one group. A group's rate counts as if this many
# more customers had been seen at the overall rate.
FORECAST_DAYS = 90
TENURE_DAYS, LAST_TENURE = 30, 8
PRIOR_CUSTOMERS = 50


def plan_name(col: str = "plan_id"):
    names = F.create_map(*[x for k, v in PLAN_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.element_at(names, F.col(col))


class Subscriptions:
    def __init__(self, subscriptions: DataFrame):
        self.subscriptions = subscriptions

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Subscriptions":
        return cls(**read_tables(spark, data_dir, TABLES))

    def _in_year(self) -> DataFrame:
        return self.subscriptions.filter(F.col("start_date").between(F.lit(YEAR_START), F.lit(YEAR_END)))

    def customer_count(self) -> DataFrame:
        return self.subscriptions.agg(F.count_distinct("customer_id").alias("customers"))

    def monthly_trials(self) -> DataFrame:
        return (self.subscriptions.filter(F.col("plan_id") == TRIAL)
                    .groupBy(month_start("start_date").alias("month_start"))
                    .agg(F.count(F.lit(1)).alias("total_customers")))

    def events_after(self, since: dt.date = SINCE) -> DataFrame:
        return (self.subscriptions.filter(F.col("start_date") >= F.lit(since))
                    .groupBy("plan_id").agg(F.count(F.lit(1)).alias("events")))

    def events_after_named(self, since: dt.date = SINCE) -> DataFrame:
        return self.events_after(since).select("plan_id", plan_name().alias("plan_name"), "events")

    def _churn_flags(self) -> DataFrame:
        per = self.subscriptions.groupBy("customer_id").agg(F.max((F.col("plan_id") == CHURN).cast("int")).alias("c"))
        return per.agg(F.sum("c").cast("bigint").alias("churned"), F.count(F.lit(1)).alias("customers"))

    def churn_rate(self) -> DataFrame:
        return self._churn_flags().select(
            safe_ratio(F.col("churned") * 100, "customers").alias("churn_percentage"))

    def churn_rate_rounded(self) -> DataFrame:
        return self._churn_flags().select(F.col("churned").alias("churn_count"),
                                          percent_rounded("churned", "customers", 1).alias("churn_percentage"))

    def _churn_after_trial(self, repeats: bool) -> DataFrame:
        firsts = first_states(self.subscriptions, "customer_id", "start_date", "plan_id", 2, repeats)
        return firsts.agg(
            F.count_if((F.col("state_1") == TRIAL) & (F.col("state_2") == CHURN)).alias("churn_count"),
            F.count(F.lit(1)).alias("_customers"))

    def churn_after_trial(self) -> DataFrame:
        a = self._churn_after_trial(repeats=True)
        return a.select("churn_count", percent_truncated("churn_count", "_customers").alias("churn_percentage"))

    def churn_after_trial_rounded(self) -> DataFrame:
        # exact repeats are dropped: they share one position in (start_date, plan_id) order
        a = self._churn_after_trial(repeats=False)
        return a.select("churn_count",
                        percent_rounded("churn_count", "_customers", 0).cast("bigint").alias("churn_percentage"))

    def plan_after_trial(self) -> DataFrame:
        f = first_states(self.subscriptions, "customer_id", "start_date", "plan_id", 2)
        f = f.filter((F.col("state_1") == TRIAL) & F.col("state_2").isNotNull())
        cols = {"basic_monthly": BASIC_MONTHLY, "pro_monthly": PRO_MONTHLY, "pro_annually": PRO_ANNUAL, "churn": CHURN}
        return f.agg(*[F.count_if(F.col("state_2") == v).alias(k) for k, v in cols.items()])

    def plan_after_trial_shares(self) -> DataFrame:
        # minima over (start_date, plan_id) are the same with or without exact repeats
        per = first_and_next_other(self.subscriptions, "customer_id", "start_date", "plan_id", TRIAL)
        total = per.select(F.count(F.lit(1))).scalar()
        moved = per.filter((F.col("first_state") == TRIAL) & F.col("next_state").isNotNull())
        counts = moved.groupBy(F.col("next_state").alias("plan_id")).agg(F.count(F.lit(1)).alias("customers"))
        return counts.select("plan_id", plan_name().alias("plan_name"), "customers",
                             percent_rounded("customers", total, 1).alias("percentage"))

    def _current_plans(self, at: dt.date) -> DataFrame:
        return state_as_of(self.subscriptions, "customer_id", "start_date", "plan_id", at)

    def plan_snapshot(self, at: dt.date = SNAPSHOT_DATE) -> DataFrame:
        cur = self._current_plans(at)
        cols = {"trial": TRIAL, "basic_monthly": BASIC_MONTHLY, "pro_monthly": PRO_MONTHLY,
                "pro_annualy": PRO_ANNUAL, "churn": CHURN}
        return cur.agg(*[F.count_if(F.col("plan_id") == v).alias(k) for k, v in cols.items()])

    def plan_snapshot_shares(self, at: dt.date = SNAPSHOT_DATE) -> DataFrame:
        cur = self._current_plans(at)
        total = cur.select(F.count(F.lit(1))).scalar()
        counts = cur.groupBy("plan_id").agg(F.count(F.lit(1)).alias("customers"))
        spark = self.subscriptions.sparkSession
        plans = (spark.range(min(PLAN_NAMES), max(PLAN_NAMES) + 1)
                      .select(F.col("id").cast("int").alias("plan_id"))
                      .select("plan_id", plan_name().alias("plan_name")))
        joined = plans.join(counts, "plan_id", "left").withColumn(
            "customers", F.coalesce(F.col("customers"), F.lit(0)).cast("bigint"))
        return joined.select("plan_id", "plan_name", "customers",
                             F.coalesce(percent_rounded("customers", total, 1), F.lit(0.0)).alias("percentage"))

    def annual_upgrades(self) -> DataFrame:
        return (self._in_year().filter(F.col("plan_id") == PRO_ANNUAL)
                    .agg(F.count_distinct("customer_id").alias("customers")))

    def days_to_annual(self) -> DataFrame:
        t = pair_gap_totals(self.subscriptions, "customer_id", "start_date", "plan_id", TRIAL, PRO_ANNUAL)
        t = t.agg(F.sum("pairs").alias("p"), F.sum("gap_sum").alias("g"))
        return t.select(F.when(F.col("p") > 0, F.col("g").cast("double") / F.col("p")).alias("avg_days"))

    def days_to_annual_buckets(self) -> DataFrame:
        s = pair_gap_stats(self.subscriptions, "customer_id", "start_date", "plan_id", TRIAL, PRO_ANNUAL,
                           PERIODS, OTHER_PERIOD)
        return (s.groupBy(F.col("label").alias("period"))
                 .agg((F.sum("gap_sum").cast("double") / F.sum("pairs")).alias("avg_days"),
                      F.sum("pairs").cast("bigint").alias("customer_count")))

    def basic_to_pro_pairs(self) -> DataFrame:
        """Pairs of a basic monthly row and a later pro monthly row of a customer, both in 2020."""
        p = ordered_pair_count(self._in_year(), "customer_id", "start_date", "plan_id", BASIC_MONTHLY, PRO_MONTHLY)
        return p.agg(F.coalesce(F.sum("pairs"), F.lit(0)).cast("bigint").alias("downgrade_count"))

    def downgrades(self) -> DataFrame:
        """Customers with a pro monthly row followed later in 2020 by a basic monthly row."""
        per = (self._in_year().groupBy("customer_id")
                   .agg(F.min(F.when(F.col("plan_id") == PRO_MONTHLY, F.col("start_date"))).alias("_pro"),
                        F.max(F.when(F.col("plan_id") == BASIC_MONTHLY, F.col("start_date"))).alias("_basic")))
        return per.agg(F.count_if(F.col("_pro") < F.col("_basic")).alias("downgrade_count"))

    def transition_detail(self) -> DataFrame:
        pairs = ordered_pairs(self._in_year(), "customer_id", "start_date", "plan_id", BASIC_MONTHLY, PRO_MONTHLY)
        return pairs.select("customer_id", F.lit(BASIC_MONTHLY).alias("plan1"), F.lit(PRO_MONTHLY).alias("plan2"),
                            "date1", "date2")

    def paid_customers_monthly(self) -> DataFrame:
        """Per month end: customers on the trial, on a paid plan (1, 2 or 3) and churned.

        Months run from the first to the last month with any row; a customer counts from the
        month of their first row, in the state of their latest row on or before the month end.
        """
        last = self.subscriptions.select(F.max(month_start("start_date"))).scalar()
        cur = states_at_month_ends(self.subscriptions, "customer_id", "start_date", "plan_id", last)
        paid = F.col("plan_id").isin(BASIC_MONTHLY, PRO_MONTHLY, PRO_ANNUAL)
        return cur.groupBy("month_end").agg(F.count_if(F.col("plan_id") == TRIAL).alias("trial_customers"),
                                            F.count_if(paid).alias("paid_customers"),
                                            F.count_if(F.col("plan_id") == CHURN).alias("churned_customers"))

    def payments(self, plans: DataFrame, first: dt.date = YEAR_START, last: dt.date = YEAR_END) -> DataFrame:
        """Every charge dated ``first`` to ``last``: monthly plans on their start day of each month, the
        annual plan once.

        An upgrade from a monthly plan between two of its due days first costs only the difference in price.
        """
        w = Window.partitionBy("customer_id").orderBy("start_date")
        days = self.subscriptions.groupBy("customer_id", "start_date").agg(F.max("plan_id").alias("plan_id"))
        runs = (days.withColumn("_same", F.lag("plan_id").over(w).eqNullSafe(F.col("plan_id"))).filter(~F.col("_same"))
                    .withColumn("_until", F.lead("start_date").over(w))
                    .withColumn("_old_start", F.lag("start_date").over(w))
                    .withColumn("_old_plan", F.lag("plan_id").over(w)))
        price = F.coalesce("price", F.lit(0).cast("decimal(5,2)"))
        old_prices = plans.select(F.col("plan_id").alias("_old_plan"), price.alias("_old_price"))
        priced = (runs.join(plans.select("plan_id", "plan_name", price.alias("_price")), "plan_id")
                      .join(old_prices, "_old_plan", "left"))

        def month_number(c):
            return F.year(c) * 12 + F.month(c)

        start = F.col("start_date")
        lo = F.greatest(F.lit(0), month_number(F.lit(first)) - month_number(start))
        hi = month_number(F.lit(last)) - month_number(start)
        monthly = F.transform(F.sequence(lo, hi), lambda k: F.add_months(start, k))
        due = (F.when(F.col("plan_id").isin(*MONTHLY_PLANS) & (lo <= hi), monthly)
                .when(F.col("plan_id") == PRO_ANNUAL, F.array(start)))
        charges = priced.withColumn("payment_date", F.explode(due)).filter(
            F.col("payment_date").between(F.lit(first), F.lit(last))
            & (F.col("_until").isNull() | (F.col("payment_date") < F.col("_until"))))
        old_due = F.add_months("_old_start", month_number(start) - month_number("_old_start"))
        upgrade = (F.col("_old_plan").isin(*MONTHLY_PLANS) & (F.col("_price") > F.col("_old_price"))
                   & (F.col("payment_date") == start) & (old_due != start))
        amount = F.when(upgrade, F.col("_price") - F.col("_old_price")).otherwise(F.col("_price"))
        return (charges.select("customer_id", "payment_date", "plan_id", "plan_name", amount.cast("decimal(5,2)").alias("amount"))
                       .filter(F.col("amount") > 0))

    def revenue_movements(self, plans: DataFrame) -> DataFrame:
        """Monthly recurring revenue at every month's end and what changed it since the month before.

        Only months in which a customer has rows can change their value, so idle months are never expanded.
        Sums are kept as exact twelfths, because an annual plan counts a twelfth of its price a month.
        """
        price = F.coalesce("price", F.lit(0)).cast("decimal(18,2)")
        twelfths = (F.when(F.col("plan_id").isin(*MONTHLY_PLANS), price * 12)
                     .when(F.col("plan_id") == PRO_ANNUAL, price).otherwise(0).cast("decimal(18,2)"))
        states = month_closing_states(self.subscriptions, "customer_id", "start_date", "plan_id")
        w = Window.partitionBy("customer_id").orderBy("month_start")
        earlier = w.rowsBetween(Window.unboundedPreceding, -1)
        zero = F.lit(0).cast("decimal(18,2)")
        v = (states.join(plans.select("plan_id", twelfths.alias("_v")), "plan_id", "left")
                   .withColumn("_v", F.coalesce("_v", zero))
                   .withColumn("_old", F.coalesce(F.lag("_v").over(w), zero))
                   .withColumn("_paid_before", F.coalesce(F.max("_v").over(earlier), zero) > 0))
        new, old = F.col("_v"), F.col("_old")
        moves = {"started": F.when((old == 0) & ~F.col("_paid_before"), new),
                 "returned": F.when((old == 0) & F.col("_paid_before"), new),
                 "expanded": F.when((old > 0) & (new > old), new - old),
                 "contracted": F.when((new > 0) & (new < old), old - new),
                 "churned": F.when((old > 0) & (new == 0), old)}
        changes = v.groupBy("month_start").agg(F.sum(new - old).alias("_change"),
                                               *[F.sum(amount).alias(name) for name, amount in moves.items()])
        # one row per calendar month, so the window spans few rows
        run = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        m = (month_calendar(self.subscriptions, "start_date").join(changes, "month_start", "left").na.fill(0)
             .withColumn("_closing", F.sum("_change").over(run)))

        def money(c):
            return c.cast("double") / 12

        return m.select("month_start", money(F.col("_closing") - F.col("_change")).alias("opening"),
                        *[money(F.col(name)).alias(name) for name in moves], money(F.col("_closing")).alias("closing"))

    def cohort_retention(self) -> DataFrame:
        """Per month of a customer's first row and month since: how many of them are on a paid plan."""
        states = month_closing_states(self.subscriptions, "customer_id", "start_date", "plan_id")
        customer = Window.partitionBy("customer_id")
        paying = F.col("plan_id").isin(*PAID_PLANS).cast("int")
        change = paying - F.coalesce(F.lag(paying).over(customer.orderBy("month_start")), F.lit(0))
        changes = (states.select("month_start", change.alias("_c"), F.min("month_start").over(customer).alias("cohort_month"))
                         .groupBy("cohort_month", "month_start")
                         .agg(F.sum("_c").alias("_c"), F.count(F.lit(1)).alias("_n")))
        sizes = changes.filter(F.col("month_start") == F.col("cohort_month")).select("cohort_month", F.col("_n").alias("customers"))
        last = self.subscriptions.select(F.max(month_start("start_date"))).scalar()
        months = F.sequence("cohort_month", last, F.expr("INTERVAL 1 MONTH"))
        grid = sizes.select("cohort_month", "customers", F.posexplode(months).alias("months_since", "month_start"))
        run = Window.partitionBy("cohort_month").orderBy("months_since").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        filled = (grid.join(changes.drop("_n"), ["cohort_month", "month_start"], "left")
                      .withColumn("paying", F.sum(F.coalesce("_c", F.lit(0))).over(run)))
        return filled.select("cohort_month", "months_since", "customers", "paying",
                             (F.lit(100.0) * F.col("paying") / F.col("customers")).alias("retention"))

    def survival(self, step: int = 30) -> DataFrame:
        """Per first paid plan and every ``step`` days: customers still observed, and the share that stays subscribed that long.

        Customers whose subscription still runs count up to the table's last day and then leave the reckoning, so they
        neither lower nor raise the share (the Kaplan-Meier estimate). Customers are first counted by plan and length, so
        the windows span days, not customers.
        """
        row = F.struct(F.col("start_date").alias("t"), F.col("plan_id").alias("plan_id"))
        per = self.subscriptions.groupBy("customer_id").agg(
            F.min(F.when(F.col("plan_id").isin(*PAID_PLANS), row)).alias("_first"),
            F.collect_set(F.when(F.col("plan_id") == CHURN, F.col("start_date"))).alias("_churns"))
        # churn has the highest plan id, so on the first paid day it comes after the paid plan
        end = F.array_min(F.filter("_churns", lambda day: day >= F.col("_first.t")))
        last = self.subscriptions.select(F.max("start_date")).scalar()
        lengths = (per.filter(F.col("_first").isNotNull())
                      .select(F.col("_first.plan_id").alias("plan_id"), F.datediff(F.coalesce(end, last), "_first.t").alias("days"),
                              end.isNotNull().cast("int").alias("_ended"))
                      .groupBy("plan_id", "days").agg(F.count(F.lit(1)).alias("_n"), F.sum("_ended").alias("_ended")))
        none = F.lit(0).cast("bigint")
        longest = lengths.groupBy("plan_id").agg(F.max("days").alias("_longest")).filter(F.col("_longest") >= step)
        steps = longest.select("plan_id", F.explode(F.sequence(F.lit(step), F.col("_longest"), F.lit(step))).alias("days"),
                               none.alias("_n"), none.alias("_ended"), F.lit(True).alias("_step"))
        days = (lengths.withColumn("_step", F.lit(False)).unionByName(steps).groupBy("plan_id", "days")
                       .agg(F.sum("_n").alias("_n"), F.sum("_ended").alias("_ended"), F.max("_step").alias("_step")))
        w = Window.partitionBy("plan_id").orderBy("days")
        at_risk = F.sum("_n").over(w.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        stays = 1 - F.col("_ended").cast("double") / F.col("at_risk")
        return (days.withColumn("at_risk", at_risk)
                    .withColumn("surviving", F.product(stays).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                    .filter("_step").select("plan_id", "days", "at_risk", "surviving"))

    def churn_forecast(self, at: dt.date = SNAPSHOT_DATE, days: int = FORECAST_DAYS) -> DataFrame:
        """Chance that each customer on a paid plan at ``at`` churns in the ``days`` after, and whether they did.

        The chance is the share that churned among customers who were on the same plan for as long,
        ``days`` earlier, drawn towards the overall share where few were. Rows after ``at`` only fill
        ``churned``. One aggregation per customer serves both dates.
        """
        then = at - dt.timedelta(days=days)

        def state(day):
            row = F.struct(F.col("start_date").alias("t"), F.col("plan_id").alias("plan_id"))
            return F.max(F.when(F.col("start_date") <= F.lit(day), row))

        def churns(day):
            inside = (F.col("start_date") > F.lit(day)) & (F.col("start_date") <= F.lit(day + dt.timedelta(days=days)))
            return F.coalesce(F.bool_or((F.col("plan_id") == CHURN) & inside), F.lit(False))

        def tenure(row, day):
            periods = F.floor(F.datediff(F.lit(day), F.col(f"{row}.t")) / TENURE_DAYS)
            return F.least(periods, F.lit(LAST_TENURE)).cast("int").alias("_tenure")

        per = self.subscriptions.groupBy("customer_id").agg(state(then).alias("_then"), churns(then).alias("_churned_then"),
                                                            state(at).alias("_now"), churns(at).alias("churned"))
        seen = (per.filter(F.col("_then.plan_id").isin(*PAID_PLANS))
                   .groupBy(F.col("_then.plan_id").alias("plan_id"), tenure("_then", then))
                   .agg(F.count(F.lit(1)).alias("_n"), F.count_if("_churned_then").alias("_c")))
        overall = seen.select((F.coalesce(F.sum("_c"), F.lit(0)) + 1) / (F.coalesce(F.sum("_n"), F.lit(0)) + 2)).scalar()
        now = per.filter(F.col("_now.plan_id").isin(*PAID_PLANS)).select(
            "customer_id", F.col("_now.plan_id").alias("plan_id"), tenure("_now", at), "churned")
        n, c = F.coalesce("_n", F.lit(0)), F.coalesce("_c", F.lit(0))
        return now.join(seen, ["plan_id", "_tenure"], "left").select(
            "customer_id", "plan_id", ((c + overall * PRIOR_CUSTOMERS) / (n + PRIOR_CUSTOMERS)).alias("churn_probability"), "churned")

    def answers(self) -> dict[str, DataFrame]:
        return {
            "subs_customer_count": self.customer_count(),
            "subs_monthly_trials": self.monthly_trials(),
            "subs_events_after": self.events_after(),
            "subs_events_after_fixed": self.events_after_named(),
            "subs_churn_rate": self.churn_rate(),
            "subs_churn_rate_fixed": self.churn_rate_rounded(),
            "subs_churn_after_trial": self.churn_after_trial(),
            "subs_churn_after_trial_fixed": self.churn_after_trial_rounded(),
            "subs_plan_after_trial": self.plan_after_trial(),
            "subs_plan_after_trial_fixed": self.plan_after_trial_shares(),
            "subs_plan_snapshot": self.plan_snapshot(),
            "subs_plan_snapshot_fixed": self.plan_snapshot_shares(),
            "subs_annual_upgrades": self.annual_upgrades(),
            "subs_days_to_annual": self.days_to_annual(),
            "subs_days_to_annual_buckets": self.days_to_annual_buckets(),
            "subs_downgrades": self.basic_to_pro_pairs(),
            "subs_downgrades_fixed": self.downgrades(),
            "subs_transition_detail": self.transition_detail(),
            "subs_paid_customers_monthly": self.paid_customers_monthly(),
            "subs_cohort_retention": self.cohort_retention(),
            "subs_survival": self.survival(),
            "subs_churn_forecast": self.churn_forecast(),
        }


# -- entry points: (spark, data_dir) -> DataFrame ----------------------------------------------
def load(spark: SparkSession, data_dir: str, namespace: str = NAMESPACE) -> DataFrame:
    """Store the event log, as read, in ``namespace``; one row count."""
    return table_counts(store_tables(read_tables(spark, data_dir, TABLES), namespace))


def from_namespace(spark: SparkSession, namespace: str = NAMESPACE) -> Subscriptions:
    return Subscriptions(spark.table(f"`{namespace}`.`subscriptions`"))


def customer_count(spark, data_dir):
    return Subscriptions.read(spark, data_dir).customer_count()


def monthly_trials(spark, data_dir):
    return Subscriptions.read(spark, data_dir).monthly_trials()


def events_after(spark, data_dir):
    return Subscriptions.read(spark, data_dir).events_after()


def events_after_named(spark, data_dir):
    return Subscriptions.read(spark, data_dir).events_after_named()


def churn_rate(spark, data_dir):
    return Subscriptions.read(spark, data_dir).churn_rate()


def churn_rate_rounded(spark, data_dir):
    return Subscriptions.read(spark, data_dir).churn_rate_rounded()


def churn_after_trial(spark, data_dir):
    return Subscriptions.read(spark, data_dir).churn_after_trial()


def churn_after_trial_rounded(spark, data_dir):
    return Subscriptions.read(spark, data_dir).churn_after_trial_rounded()


def plan_after_trial(spark, data_dir):
    return Subscriptions.read(spark, data_dir).plan_after_trial()


def plan_after_trial_shares(spark, data_dir):
    return Subscriptions.read(spark, data_dir).plan_after_trial_shares()


def plan_snapshot(spark, data_dir):
    return Subscriptions.read(spark, data_dir).plan_snapshot()


def plan_snapshot_shares(spark, data_dir):
    return Subscriptions.read(spark, data_dir).plan_snapshot_shares()


def annual_upgrades(spark, data_dir):
    return Subscriptions.read(spark, data_dir).annual_upgrades()


def days_to_annual(spark, data_dir):
    return Subscriptions.read(spark, data_dir).days_to_annual()


def days_to_annual_buckets(spark, data_dir):
    return Subscriptions.read(spark, data_dir).days_to_annual_buckets()


def basic_to_pro_pairs(spark, data_dir):
    return Subscriptions.read(spark, data_dir).basic_to_pro_pairs()


def downgrades(spark, data_dir):
    return Subscriptions.read(spark, data_dir).downgrades()


def transition_detail(spark, data_dir):
    return Subscriptions.read(spark, data_dir).transition_detail()


def paid_customers_monthly(spark, data_dir):
    return Subscriptions.read(spark, data_dir).paid_customers_monthly()


def payments_2020(spark, data_dir, namespace: str = NAMESPACE):
    """Write the payments of 2020 (replacing the previous table) and read them back."""
    payments = Subscriptions.read(spark, data_dir).payments(read_table(spark, data_dir, "plans"))
    return store_table(payments, namespace, "payments_2020")


def revenue_movements(spark, data_dir):
    return Subscriptions.read(spark, data_dir).revenue_movements(read_table(spark, data_dir, "plans"))


def cohort_retention(spark, data_dir):
    return Subscriptions.read(spark, data_dir).cohort_retention()


def churn_forecast(spark, data_dir):
    return Subscriptions.read(spark, data_dir).churn_forecast()


def survival(spark, data_dir):
    return Subscriptions.read(spark, data_dir).survival()
