"""Study-level checks that need no SQL: alternative plans agree, approximations stay close, reports
hold every answer, loads are repeatable, and invariants between answers hold."""

import json
import os

import pytest
from pyspark.sql import functions as F

from bizlytics.plans import bank, delivery, mart, subscriptions
from tests.conftest import data_root


def bag(df):
    return sorted(tuple(r) for r in df.collect())


def rounded(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def sf(spark):
    return os.path.join(data_root(), "sf0.01")


def test_approximate_distinct_customers_stay_close(spark, sf):
    b = bank.Bank.read(spark, sf)
    exact = dict(bag(b.region_customers()))
    approx = dict(bag(b.region_customers_approx()))
    assert set(exact) == set(approx)
    for region, n in exact.items():
        assert abs(approx[region] - n) <= 0.05 * n


def test_approximate_percentiles_stay_close(spark, sf):
    b = bank.Bank.read(spark, sf)
    exact = {r["region_id"]: r for r in b.reallocation_stats().collect()}
    approx = {r["region_id"]: r for r in b.reallocation_percentiles_approx().collect()}
    assert set(exact) == set(approx)
    for region, row in exact.items():
        for p in ("p_50", "p_80", "p_95"):
            assert abs(approx[region][p] - row[p]) <= 1


def test_loads_are_repeatable_and_keep_every_row(spark, sf):
    first = dict(bag(subscriptions.load(spark, sf)))
    again = dict(bag(subscriptions.load(spark, sf)))
    assert first == again == {"subscriptions": spark.read.parquet(os.path.join(sf, "subscriptions.parquet")).count()}


def test_last_month_end_balance_equals_the_signed_total(spark, sf):
    b = bank.Bank.read(spark, sf)
    closing = b.closing_balance()
    last = closing.groupBy("customer_id").agg(F.max_by("closing_balance", "month_start").alias("b"))
    t = b.customer_transactions
    signed = F.when(F.col("txn_type").isin("purchase", "withdrawal"), -F.col("txn_amount")).otherwise(F.col("txn_amount"))
    totals = t.groupBy("customer_id").agg(F.sum(signed).alias("b"))
    assert bag(last) == bag(totals)
    months = closing.groupBy("customer_id").agg(F.count("*").alias("n"), F.min("month_start").alias("lo"),
                                                F.max("month_start").alias("hi"))
    gaps = months.filter(F.col("n") != F.months_between("hi", "lo").cast("int") + 1)
    assert gaps.count() == 0


def test_changed_and_unchanged_lines_add_up_to_delivered_lines(spark, sf):
    d = delivery.Delivery.read(spark, sf)
    ch = d.changes().agg(F.sum(F.col("changes") + F.col("no_changes"))).first()[0]
    delivered = d.by_item().agg(F.sum("delivered")).first()[0]
    assert ch == delivered


def test_shares_sum_to_one_hundred(spark, sf):
    s = subscriptions.Subscriptions.read(spark, sf)
    shares = s.plan_snapshot_shares()
    assert abs(shares.agg(F.sum("percentage")).first()[0] - 100) <= 0.05 * shares.count()


def test_repartitioned_input_gives_the_same_answers(spark, sf):
    b = bank.Bank.read(spark, sf)
    shuffled = bank.Bank(b.customer_nodes.repartition(7), b.customer_transactions.repartition(5, "txn_date"))
    for name in ("bank_running_balance", "bank_closing_balance_fixed", "bank_reallocation_stats_fixed",
                 "bank_allocation_trailing_avg"):
        assert rounded(b.answers()[name]) == rounded(shuffled.answers()[name]), name


def test_an_account_with_most_of_the_rows(spark):
    # made-up ledger: account 1 holds 20,000 rows over 12 days, 30 other accounts a few rows each
    import datetime as dt
    import random
    from collections import defaultdict
    from bizlytics.sources.tables import SCHEMAS
    rng = random.Random(3)
    start = dt.date(2021, 1, 1)
    rows = [(1, start + dt.timedelta(days=rng.randrange(12)), rng.choice(["deposit", "purchase", "withdrawal"]),
             rng.randrange(0, 1000)) for _ in range(20000)]
    rows += [(c, start + dt.timedelta(days=rng.randrange(60)), rng.choice(["deposit", "purchase"]), rng.randrange(1000))
             for c in range(2, 32) for _ in range(rng.randrange(1, 6))]
    txns = spark.createDataFrame(rows, SCHEMAS["customer_transactions"]).repartition(8)
    nodes = spark.createDataFrame([(1, 1, 1, start, dt.date(9999, 12, 31))], SCHEMAS["customer_nodes"])
    b = bank.Bank(nodes, txns)
    net = defaultdict(int)
    for c, d, typ, amt in rows:
        net[(c, d)] += -amt if typ in ("purchase", "withdrawal") else amt
    want, run = {}, defaultdict(int)
    for c, d in sorted(net):
        run[c] += net[(c, d)]
        want[(c, d)] = run[c]
    assert {(r["customer_id"], r["txn_date"]): r["balance"] for r in b.running_balance().collect()} == want
    stats = {r["customer_id"]: (r["min_balance"], r["max_balance"]) for r in b.balance_stats().collect()}
    assert stats[1] == (min(v for (c, _), v in want.items() if c == 1), max(v for (c, _), v in want.items() if c == 1))


def test_before_after_breakdowns_add_up_to_the_totals(spark, sf):
    m = mart.Mart.read(spark, sf)
    totals = {(r["calendar_year"], r["weeks"]): (r["before_sales"], r["after_sales"]) for r in m.before_after().collect()}
    assert totals
    by = m.before_after_by()
    for dim in ("region", "platform", "demographic"):
        sums = (by.filter(F.col("dimension") == dim).groupBy("calendar_year", "weeks")
                  .agg(F.sum("before_sales").alias("b"), F.sum("after_sales").alias("a")).collect())
        assert {(r["calendar_year"], r["weeks"]): (r["b"], r["a"]) for r in sums} == totals, dim
