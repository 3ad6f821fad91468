"""Hand-worked cases of single answers that generated data does not hold. All rows are made up."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from bizlytics.plans.bank import Bank
from bizlytics.plans.delivery import Delivery
from bizlytics.plans.loyalty import Loyalty
from bizlytics.plans.mart import Mart
from bizlytics.plans.subscriptions import Subscriptions
from bizlytics.sources.tables import SCHEMAS
from bizlytics.streaming.live_balance import live_balance

D = dt.date


def _table(spark, name, rows=()):
    return spark.createDataFrame(list(rows), SCHEMAS[name])


def _delivery(spark, lines=(), dispatch=(), recipes=(), toppings=()):
    return Delivery(_table(spark, "customer_orders", lines), _table(spark, "runner_orders", dispatch), _table(spark, "runners"),
                    _table(spark, "pizza_recipes", recipes), _table(spark, "pizza_toppings", toppings))


def test_allocation_skips_a_month_without_transactions(spark):
    ledger = [(1, D(2020, 1, 10), "deposit", 100), (1, D(2020, 3, 5), "deposit", 50), (1, D(2020, 4, 2), "withdrawal", 30)]
    bank = Bank(_table(spark, "customer_nodes"), _table(spark, "customer_transactions", ledger))
    assert {tuple(r) for r in bank.allocation_prior_month().collect()} == {(D(2020, 3, 1), 100), (D(2020, 4, 1), 150)}
    trailing = {r["month_start"]: r["allocation"] for r in bank.allocation_trailing_avg().collect()}
    # The 30 days before April: March 2 to 4 at 100, March 5 to 31 at 150.
    assert trailing == {D(2020, 3, 1): 100.0, D(2020, 4, 1): pytest.approx((3 * 100 + 27 * 150) / 30)}


def test_distances_are_not_rounded(spark):
    at = dt.datetime(2021, 1, 1, 12)
    lines = [(o, 7, 1, None, None, at) for o in (1, 2, 3)]
    dispatch = [(o, 1, "2021-01-01 12:10:00", km, "10", None) for o, km in ((1, "10km"), (2, "10 km"), (3, "12"))]
    d = _delivery(spark, lines, dispatch)
    assert d.customer_distance().first()["avg_distance"] == pytest.approx(32 / 3, rel=1e-12)
    assert d.customer_distance_by_line().first()["avg_distance"] == pytest.approx(32 / 3, rel=1e-12)


def test_a_bare_date_is_no_pickup_time(spark):
    d = _delivery(spark, dispatch=[(1, 1, "2021-01-05", "1", "1", None), (2, 1, "2021-01-05 10:00:00", "1", "1", None)])
    assert {r["order_id"]: r["pickup_time"] for r in d.dispatch().collect()} == {1: None, 2: dt.datetime(2021, 1, 5, 10)}


def test_ingredients_with_very_many_toppings(spark):
    at = dt.datetime(2021, 1, 1, 12)
    d = _delivery(spark, [(1, 7, 1, None, None, at), (2, 7, 1, "2", "150000, 1, 999999", at)], recipes=[(1, "Plain", "1, 2")])
    d.pizza_toppings = spark.range(1, 150_001).select(F.col("id").alias("topping_id"), F.concat(F.lit("T"), F.lpad("id", 6, "0")).alias("topping_name"))
    assert {r["order_id"]: r["ingredients"] for r in d.ingredient_list().collect()} == {
        1: "Plain: T000001, T000002", 2: "Plain: 2xT000001, T150000"}
    assert {r["order_id"]: r["ingredients"] for r in d.ingredient_list_by_group().collect()} == {
        1: "1x T000001,1x T000002", 2: "2x T000001,1x T150000"}


def test_live_balance_reads_a_table_of_several_files(spark):
    folder = tempfile.mkdtemp(prefix="ledger-")
    rows = [(c, D(2020, 1, 1 + k), "deposit", 10 * k) for c in (1, 2) for k in range(1, 6)]
    _table(spark, "customer_transactions", rows).repartition(4).write.parquet(os.path.join(folder, "customer_transactions.parquet"))
    assert {tuple(r) for r in live_balance(spark, folder).collect()} == {(1, 150), (2, 150)}


def _plans(spark):
    prices = {0: "0.00", 1: "10.00", 2: "20.00", 3: "200.00", 4: None}
    return spark.createDataFrame([(k, f"plan {k}", v) for k, v in prices.items()], "plan_id bigint, plan_name string, price string") \
                .withColumn("price", F.col("price").cast("decimal(5,2)"))


def test_payments_on_month_ends_and_after_upgrades(spark):
    rows = [(1, 1, D(2020, 1, 31)), (1, 2, D(2020, 3, 31)),   # upgraded on a due day: full price
            (1, 4, D(2020, 5, 1)),
            (2, 1, D(2019, 11, 15)), (2, 3, D(2020, 1, 20)),  # upgraded between due days: the difference
            (2, 3, D(2020, 6, 1)),                            # the same plan again changes nothing
            (3, 0, D(2020, 12, 1)), (3, 1, D(2020, 12, 8)), (3, 2, D(2020, 12, 8))]
    s = Subscriptions(_table(spark, "subscriptions", rows))
    got = {(r["customer_id"], r["payment_date"]): (r["plan_id"], float(r["amount"])) for r in s.payments(_plans(spark)).collect()}
    assert got == {(1, D(2020, 1, 31)): (1, 10.0), (1, D(2020, 2, 29)): (1, 10.0), (1, D(2020, 3, 31)): (2, 20.0),
                   (1, D(2020, 4, 30)): (2, 20.0), (2, D(2020, 1, 15)): (1, 10.0), (2, D(2020, 1, 20)): (3, 190.0),
                   (3, D(2020, 12, 8)): (2, 20.0)}


def test_revenue_movements_over_an_idle_month(spark):
    rows = [(1, 1, D(2020, 1, 5)), (1, 4, D(2020, 2, 5)), (1, 2, D(2020, 4, 1)), (2, 2, D(2020, 1, 9)), (2, 1, D(2020, 2, 9))]
    s = Subscriptions(_table(spark, "subscriptions", rows))
    got = {tuple(r) for r in s.revenue_movements(_plans(spark)).collect()}
    assert got == {(D(2020, 1, 1), 0.0, 30.0, 0.0, 0.0, 0.0, 0.0, 30.0), (D(2020, 2, 1), 30.0, 0.0, 0.0, 0.0, 10.0, 10.0, 10.0),
                   (D(2020, 3, 1), 10.0, 0.0, 0.0, 0.0, 0.0, 0.0, 10.0), (D(2020, 4, 1), 10.0, 0.0, 20.0, 0.0, 0.0, 0.0, 30.0)}
    assert {tuple(r) for r in s.cohort_retention().collect()} == {
        (D(2020, 1, 1), 0, 2, 2, 100.0), (D(2020, 1, 1), 1, 2, 1, 50.0), (D(2020, 1, 1), 2, 2, 1, 50.0), (D(2020, 1, 1), 3, 2, 2, 100.0)}


def test_churn_forecast_uses_no_later_rows_and_beats_one_rate_for_all(spark):
    """Made-up customers: those on the basic plan churn in half of all cases, those on the annual plan never."""
    rows = []
    for c in range(400):
        start = D(2020, 9, 20) if c % 2 else D(2020, 12, 19)
        rows.append((c, 1 if c % 4 < 2 else 3, start))
        if c % 4 < 2 and c % 8 < 4:
            rows.append((c, 4, start + dt.timedelta(days=40)))
    forecast = Subscriptions(_table(spark, "subscriptions", rows)).churn_forecast().collect()
    known = Subscriptions(_table(spark, "subscriptions", [r for r in rows if r[2] <= D(2020, 12, 31)])).churn_forecast().collect()
    assert {r["customer_id"]: r["churn_probability"] for r in forecast} == {r["customer_id"]: r["churn_probability"] for r in known}
    assert sum(r["churned"] for r in forecast) == 50 and not any(r["churned"] for r in known)
    error = sum((r["churn_probability"] - r["churned"]) ** 2 for r in forecast)
    assert error < sum((0.25 - r["churned"]) ** 2 for r in forecast)


def test_forecast_without_history(spark):
    rows = [(1, 1, D(2020, 12, 30)), (2, 4, D(2020, 12, 30))]
    (only,) = Subscriptions(_table(spark, "subscriptions", rows)).churn_forecast().collect()
    assert only["customer_id"] == 1 and only["churn_probability"] == pytest.approx(0.5)


def test_node_storage_counts_the_node_at_the_month_end(spark):
    ledger = [(1, D(2020, 1, 10), "deposit", 100), (2, D(2020, 1, 3), "withdrawal", 5), (1, D(2020, 2, 5), "deposit", 50)]
    nodes = [(1, 1, 1, D(2020, 1, 1), D(2020, 1, 30)), (1, 1, 2, D(2020, 1, 31), D(9999, 12, 31)),
             (1, 1, 2, D(2020, 1, 31), D(9999, 12, 31)), (2, 1, 2, D(2019, 1, 1), D(2020, 1, 31))]
    bank = Bank(_table(spark, "customer_nodes", nodes), _table(spark, "customer_transactions", ledger))
    assert {tuple(r) for r in bank.node_storage().collect()} == {(D(2020, 1, 1), 1, 2, 2, 100), (D(2020, 2, 1), 1, 2, 1, 150)}


def test_yearly_growth_needs_the_year_before(spark):
    rows = [(f"1/6/{y}", region, "Retail", "C1", "New", 1, sales) for y, region, sales in
            ((18, "Asia", 100), (19, "Asia", 150), (19, "Europe", 50), (20, "Europe", 25), (21, "Asia", 9))]
    got = {(r["calendar_year"], r["region"]): (r["sales"], r["previous_sales"], r["growth"])
           for r in Mart(_table(spark, "weekly_sales", rows)).yearly_growth().collect() if r["platform"] is None and r["demographic"] is None}
    assert got == {(2018, None): (100, None, None), (2018, "Asia"): (100, None, None), (2019, None): (200, 100, 100.0),
                   (2019, "Asia"): (150, 100, 50.0), (2019, "Europe"): (50, None, None), (2020, None): (25, 200, -87.5),
                   (2020, "Europe"): (25, 50, -50.0), (2021, None): (9, 25, -64.0), (2021, "Asia"): (9, None, None)}


def test_unreadable_dates_have_no_year_before(spark):
    """The date is unreadable on purpose."""
    (row,) = Mart(_table(spark, "weekly_sales", [("soon", "Asia", "Retail", "C1", "New", 1, 7)])).yearly_growth().where(
        "region is not null and platform is not null and demographic is not null").collect()
    assert (row["calendar_year"], row["sales"], row["previous_sales"], row["growth"]) == (None, 7, None, None)


def test_customers_on_two_nodes_or_none(spark):
    nodes = [(1, 1, 1, D(2020, 1, 1), D(2020, 1, 10)), (1, 1, 2, D(2020, 1, 8), D(2020, 1, 12)), (1, 1, 1, D(2020, 1, 5), D(2020, 1, 9)),
             (1, 2, 1, D(2020, 1, 11), D(2020, 1, 12)), (1, 1, 1, D(2020, 1, 20), D(9999, 12, 31)), (1, 1, 5, D(2020, 1, 15), D(2020, 1, 14)),
             (2, 1, 1, D(2020, 1, 1), D(2020, 1, 5)), (2, 1, 2, D(2020, 1, 6), D(2020, 1, 7))]
    got = {tuple(r) for r in Bank(_table(spark, "customer_nodes", nodes), None).node_overlaps().collect()}
    # The second node of 8 January changes to another on the 11th, which leaves two at a time.
    assert got == {(1, D(2020, 1, 8), D(2020, 1, 12), 2), (1, D(2020, 1, 13), D(2020, 1, 19), 0)}


def test_runner_load_ends_before_the_next_start(spark):
    trips = [(1, 7, "2021-01-01 23:50:00", "1", "20", None), (2, 7, "2021-01-02 00:10:00", "1", "5", None), (3, 7, "2021-01-02 00:05:00", "1", "60", None),
             (4, 8, "2021-01-02 00:12:00", "1", "1", ""), (5, 8, "2021-01-02 00:12:00", "1", "0", ""), (6, 9, None, "1", "9", None),
             (7, 9, "2021-01-02 00:12:00", "1", "5", "Customer Cancellation")]
    got = {r["runner_id"]: tuple(r)[1:] for r in _delivery(spark, dispatch=trips).runner_load().collect()}
    assert got == {7: (3, 2, dt.datetime(2021, 1, 2, 0, 5)), 8: (1, 1, dt.datetime(2021, 1, 2, 0, 12)), None: (4, 3, dt.datetime(2021, 1, 2, 0, 12))}


def test_survival_leaves_running_subscriptions_out_of_the_share(spark):
    rows = [(1, 0, D(2020, 1, 1)), (1, 1, D(2020, 1, 8)), (1, 4, D(2020, 2, 7)),   # ends after 30 days
            (2, 4, D(2020, 1, 1)), (2, 1, D(2020, 1, 8)), (2, 3, D(2020, 2, 1)),   # still runs after 63 days
            (3, 1, D(2020, 3, 1)), (4, 1, D(2020, 1, 11)), (4, 4, D(2020, 3, 11)), (4, 1, D(2020, 3, 11)), (5, 0, D(2020, 1, 1))]
    got = sorted(tuple(r) for r in Subscriptions(_table(spark, "subscriptions", rows)).survival().collect())
    assert got == [(1, 30, 3, pytest.approx(2 / 3)), (1, 60, 2, pytest.approx(1 / 3))]


def test_dish_pairs_count_visits_not_purchases(spark):
    menu = [(1, "curry", 10), (2, "ramen", 12), (3, "curry", 11)]
    bought = [("A", D(2021, 1, 1), p) for p in (1, 1, 2, 3, None, 99)] + [("A", D(2021, 1, 2), 1), ("B", D(2021, 1, 1), 2), ("B", D(2021, 1, 3), 99)]
    loyalty = Loyalty(_table(spark, "purchases", bought), _table(spark, "menu", menu), _table(spark, "members"))
    (pair,) = loyalty.dish_pairs().collect()
    assert tuple(pair)[:3] == ("curry", "ramen", 1)
    assert pair["support"] == pytest.approx(1 / 3) and pair["lift"] == pytest.approx((1 / 3) / (2 / 3 * 2 / 3))


def test_order_revenue_charges_known_extras_only(spark):
    at = dt.datetime(2021, 1, 1, 12)
    lines = [(1, 7, 1, "5", "5, 5, 99", at), (1, 7, 1, "5", "5, 5, 99", at), (1, 7, 42, None, "5", at), (2, 7, 1, None, None, at)]
    d = _delivery(spark, lines, [(1, 1, None, None, None, "null"), (2, 1, None, None, None, "Customer Cancellation")],
                  toppings=[(5, "Olives")])
    prices = spark.sql("SELECT 1L AS pizza_id, 9.90BD AS price, 0.55BD AS extra_charge")
    (order,) = d.order_revenue(prices).collect()
    assert (order["order_id"], order["pizzas"], order["extras"], float(order["revenue"])) == (1, 3, 5, 22.0)


def test_bad_rows_keep_their_raw_text(spark):
    """Rows are corrupted on purpose."""
    at = dt.datetime(2021, 1, 2, 12)
    d = _delivery(spark, [(1, 7, 1, "null", "5, x", at), (1, 7, 1, "", "5,", at), (3, 7, 2, "6", "6", at)],
                  [(1, 1, "2021-01-02 11:00:00", "3km", "9 mins", ""), (2, 8, "soon", "3km", "9 mins", None)],
                  [(1, "Plain", "5")], [(5, "Olives")])
    d.runners = _table(spark, "runners", [(1, D(2021, 1, 3))])
    got = {(r["rule"], r["order_id"]) for r in d.rule_breaks().collect()}
    assert got == {("unknown topping", 1), ("unknown topping", 3), ("not dispatched", 3), ("unknown pizza", 3), ("no order", 2),
                   ("unknown runner", 2), ("unreadable measure", 2), ("early pickup", 1), ("unregistered runner", 1)}
    assert any('"extras":"5, x"' in r["record"] for r in d.rule_breaks().collect())
