"""Recommendations and the allocation experiment on held-out purchases, made-up tastes and whole groups."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from bizlytics.plans.bank import OPTIONS, Bank
from bizlytics.plans.loyalty import Loyalty
from bizlytics.sources.tables import SCHEMAS
from tests.conftest import data_root

DAY = dt.date(2021, 1, 1)


def test_recommendations_hit_as_often_as_the_most_bought_dishes(spark):
    study = Loyalty.read(spark, os.path.join(data_root(), "sf0.01"))
    cut = study.purchases.agg(F.max("order_date")).first()[0] - dt.timedelta(days=30)
    later = {(r[0], r[1]) for r in study.priced().where(F.col("order_date") > F.lit(cut)).select("customer_id", "product_name").distinct().collect()}
    known = Loyalty(study.purchases.where(F.col("order_date") <= F.lit(cut)), study.menu, study.members)
    bought, counts = {}, {}
    for customer, dish, n in known.priced().groupBy("customer_id", "product_name").count().collect():
        bought.setdefault(customer, set()).add(dish)
        counts[dish] = counts.get(dish, 0) + n
    got = known.recommendations().collect()
    assert not any(r["product_name"] in bought[r["customer_id"]] for r in got)
    popular = sorted(counts, key=lambda d: -counts[d])
    hits = sum((r["customer_id"], r["product_name"]) in later for r in got)
    usual = sum((c, d) in later for c, own in bought.items() for d in [d for d in popular if d not in own][:5])
    assert hits >= 0.9 * usual > 0


def test_recommendations_follow_tastes(spark):
    rng = random.Random(3)
    menu = [(k, f"dish {k:02}", 5) for k in range(20)] + [(20, "dish 00", 6), (21, "new", 7), (22, None, 1)]
    rows = [(f"c{c}", DAY, k + 10 * (c % 2)) for c in range(200) for k in rng.sample(range(10), 5)] + [("all", DAY, k) for k in range(19)] + [("none", DAY, 99), ("odd", DAY, None)]
    got = Loyalty(spark.createDataFrame(rows, SCHEMAS["purchases"]), spark.createDataFrame(menu, SCHEMAS["menu"]), None).recommendations().collect()
    by_customer = {}
    for r in sorted(got, key=lambda r: r["place"]):
        by_customer.setdefault(r["customer_id"], []).append(r["product_name"])
    assert by_customer.pop("all") == ["dish 19", "new"]
    assert len(by_customer) == 200 and all(len(set(d)) == 5 for d in by_customer.values())
    own = sum((int(d.split()[1]) >= 10) == int(c[1:]) % 2 for c, dishes in by_customer.items() for d in dishes)
    assert own >= 0.9 * 1000


@pytest.fixture(scope="module")
def bank(spark):
    return Bank.read(spark, os.path.join(data_root(), "sf0.1"))


def test_each_group_gets_what_its_option_gives(bank):
    rows = bank.allocation_experiment()
    options = rows.select("customer_id", "option").distinct()
    sizes = {r["option"]: r["count"] for r in options.groupBy("option").count().collect()}
    total = sum(sizes.values())
    assert options.select("customer_id").distinct().count() == total and all(0.3 <= sizes[o] / total <= 0.37 for o in OPTIONS)
    got = {(r["option"], r["month_start"]): r["a"] for r in rows.groupBy("option", "month_start").agg(F.sum("allocation").alias("a")).collect()}
    for option, answer in (("prior_month", Bank.allocation_prior_month), ("trailing_avg", Bank.allocation_trailing_avg)):
        own = bank.customer_transactions.join(options.where(F.col("option") == option), "customer_id", "left_semi")
        assert {(option, r["month_start"]): pytest.approx(r["allocation"]) for r in answer(Bank(bank.customer_nodes, own)).collect()} == {
            k: v for k, v in got.items() if k[0] == option}
    peaks = bank.month_end_balances().where("opening_balance is not null").join(options.where("option = 'realtime'"), "customer_id")
    assert {("realtime", r[0]): r[1] for r in peaks.groupBy("month_start").agg(F.sum(F.greatest("peak_balance", F.lit(0)))).collect()} == {
        k: v for k, v in got.items() if k[0] == "realtime"}


def test_options_stay_when_the_table_grows(bank, spark):
    some = bank.customer_transactions.where("customer_id % 7 < 3")
    few = {tuple(r) for r in Bank(bank.customer_nodes, some).allocation_experiment().select("customer_id", "option").distinct().collect()}
    assert few <= {tuple(r) for r in bank.allocation_experiment().select("customer_id", "option").distinct().collect()}
