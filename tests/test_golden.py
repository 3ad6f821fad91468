"""Hand-worked answers on tiny made-up tables, one per study.

The expected values were worked out by hand from the rows below (see the comments), so they pin
the intended semantics independently of any other formulation of the queries.
"""

import datetime as dt

import pytest

from bizlytics.plans import bank, delivery, loyalty, mart, subscriptions
from bizlytics.sources.tables import SCHEMAS

D = dt.date
T = dt.datetime


def frame(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


def bag(df):
    return sorted(tuple(r) for r in df.collect())


def close(a, b):
    return all(x == pytest.approx(y) if isinstance(y, float) else x == y for x, y in zip(a, b)) and len(a) == len(b)


# -- loyalty -------------------------------------------------------------------------------------
# Made-up customers A, B, C. A joins on 01-05, B on 01-09 (and buys that day), C never joins.
# A's last day before joining holds only a purchase with no product; C buys an unknown id 9.
@pytest.fixture(scope="module")
def shop(spark):
    menu = frame(spark, "menu", [(1, "Ramen", 12), (2, "Tacos", 10), (3, "Gyoza", 8)])
    purchases = frame(spark, "purchases", [
        ("A", D(2021, 1, 1), 1), ("A", D(2021, 1, 1), 2), ("A", D(2021, 1, 2), None), ("A", D(2021, 1, 5), 3),
        ("A", D(2021, 1, 5), 3), ("A", D(2021, 1, 10), 1),
        ("B", D(2021, 1, 3), 2), ("B", D(2021, 1, 4), 2), ("B", D(2021, 1, 9), 1), ("B", D(2021, 1, 12), 3),
        ("C", D(2021, 1, 2), 3), ("C", D(2021, 1, 2), 9)])
    members = frame(spark, "members", [("A", D(2021, 1, 5)), ("B", D(2021, 1, 9))])
    return loyalty.Loyalty(purchases, menu, members)


def test_loyalty_spend_visits_and_firsts(shop):
    assert bag(shop.total_spend()) == [("A", 50), ("B", 40), ("C", 8)]
    assert bag(shop.visit_days()) == [("A", 4), ("B", 4), ("C", 1)]
    assert bag(shop.first_item()) == [("A", 1), ("B", 2), ("C", 3)]
    # the highest id sold is C's unknown product 9, whatever its sales
    assert bag(shop.top_id_purchases()) == [("C", 1)]
    # product 3 is bought 4 times, products 1 and 2 three times each
    assert bag(shop.top_item_purchases()) == [("A", 3, 2), ("B", 3, 1), ("C", 3, 1)]
    assert bag(shop.favourite_id()) == [("A", 1, 2), ("A", 3, 2), ("B", 2, 2), ("C", 3, 1), ("C", 9, 1)]


def test_loyalty_around_joining(shop):
    assert bag(shop.first_after_join()) == [("A", 1, "Ramen"), ("B", 3, "Gyoza")]
    # A's latest earlier day has only the product-less row, so A gives no row
    assert bag(shop.last_before_join()) == [("B", 2, "Tacos")]
    assert bag(shop.pre_join_totals()) == [("A", 2, 22), ("B", 2, 20)]


def test_loyalty_points(shop):
    # x20 for product 1: A 240 + 100 + 160 + 240, B 100 + 100 + 240 + 80, C 80
    assert bag(shop.points()) == [("A", 740), ("B", 520), ("C", 80)]
    # before joining (or never joined): x20 for product 3; from joining: x20 for everything
    assert bag(shop.member_points()) == [("A", 220, 560, 780), ("B", 200, 400, 600), ("C", 160, 0, 160)]
    # members only: x20 in the first week of membership, otherwise x20 only for product 1
    assert bag(shop.member_points_fixed()) == [("A", 900), ("B", 600)]


# -- delivery ------------------------------------------------------------------------------------
# Made-up shop: order 1 has two plain Orto pizzas, order 2 a Carne without Bacon with Basil twice,
# order 3 an Orto without Kale with the unknown extra 99 (picked up after midnight), order 4 is
# cancelled.
@pytest.fixture(scope="module")
def pizzas(spark):
    toppings = frame(spark, "pizza_toppings", [(1, "Basil"), (2, "Kale"), (3, "Feta"), (4, "Bacon"), (10, "BBQ")])
    recipes = frame(spark, "pizza_recipes", [(1, "Orto", "1, 2, 10"), (2, "Carne", "4,3")])
    lines = frame(spark, "customer_orders", [
        (1, 100, 1, "", "null", T(2021, 1, 1, 12, 0)), (1, 100, 1, None, None, T(2021, 1, 1, 12, 0)),
        (2, 100, 2, "4", "1, 1", T(2021, 1, 2, 19, 30)), (3, 200, 1, " 2", "99", T(2021, 1, 3, 23, 10)),
        (4, 200, 2, "", "", T(2021, 1, 4, 13, 0))])
    dispatch = frame(spark, "runner_orders", [
        (1, 1, "2021-01-01 12:10:00", "10km", "20 minutes", ""),
        (2, 1, "2021-01-02 19:50:00", "5.5 km", "15mins", "null"),
        (3, 2, "2021-01-04 00:05:00", "12", "30", None),
        (4, 2, "null", "null", "null", "Restaurant Cancellation")])
    runners = frame(spark, "runners", [(1, D(2021, 1, 1)), (2, D(2021, 1, 9)), (3, D(2020, 12, 30))])
    return delivery.Delivery(lines, dispatch, runners, recipes, toppings)


def test_delivery_counts(pizzas):
    assert bag(pizzas.changes()) == [(100, 1, 2), (200, 1, 0)]
    assert bag(pizzas.success_rate()) == [(1, 2, 2, 100), (2, 2, 1, 50)]
    assert bag(pizzas.runner_signups()) == [(1, 2), (2, 1)]
    assert bag(pizzas.largest_order()) == [(1, 100, 2)]


def test_delivery_times_and_speeds(pizzas):
    assert bag(pizzas.pickup_time()) == [(1, 900.0), (2, 3300.0)]
    assert bag(pizzas.pickup_time_by_line()) == [(1, 800.0), (2, 3300.0)]
    assert bag(pizzas.duration_range()) == [(15.0,)]
    assert bag(pizzas.distance_range()) == [(12.0, 5.5)]
    got = bag(pizzas.speed_per_order())
    want = [(1, 1, 10.0, 20.0, 30.0), (1, 2, 5.5, 15.0, 22.0), (2, 3, 12.0, 30.0, 24.0)]
    assert len(got) == len(want) and all(close(g, w) for g, w in zip(got, want))


def test_delivery_ingredients(pizzas):
    # names sort by bytes, so 'BBQ' comes before 'Basil'
    assert bag(pizzas.ingredient_list()) == [
        (1, 100, 1, "Orto: BBQ, Basil, Kale"), (1, 100, 1, "Orto: BBQ, Basil, Kale"),
        (2, 100, 2, "Carne: 2xBasil, Feta"), (3, 200, 1, "Orto: BBQ, Basil"), (4, 200, 2, "Carne: Bacon, Feta")]
    assert bag(pizzas.item_labels()) == [
        (1, 100, 1, "Orto"), (1, 100, 1, "Orto"), (2, 100, 2, "Carne - Exclude Bacon - Extra Basil"),
        (3, 200, 1, "Orto - Exclude Kale"), (4, 200, 2, "Carne")]
    assert bag(pizzas.ingredient_usage()) == [(1, "Basil", 5), (2, "Kale", 2), (3, "Feta", 1), (10, "BBQ", 3)]
    assert bag(pizzas.ingredient_list_by_group()) == [
        (100, 1, 1, "2x BBQ,2x Basil,2x Kale"), (100, 2, 2, "2x Basil,1x Feta"), (200, 3, 1, "1x BBQ,1x Basil"),
        (200, 4, 2, "1x Bacon,1x Feta")]


# -- subscriptions ---------------------------------------------------------------------------------
# Made-up customers: 1 churns after the trial; 2 goes pro, then basic, then annual; 3 changes plan
# twice on one day and churns in 2021; 4 has an exact repeat of its annual row.
@pytest.fixture(scope="module")
def subs(spark):
    return subscriptions.Subscriptions(frame(spark, "subscriptions", [
        (1, 0, D(2020, 1, 1)), (1, 4, D(2020, 1, 8)),
        (2, 0, D(2020, 1, 1)), (2, 2, D(2020, 1, 8)), (2, 1, D(2020, 3, 1)), (2, 3, D(2020, 6, 1)),
        (3, 0, D(2020, 2, 1)), (3, 1, D(2020, 2, 8)), (3, 2, D(2020, 2, 8)), (3, 3, D(2020, 5, 1)), (3, 4, D(2021, 1, 5)),
        (4, 0, D(2020, 3, 1)), (4, 3, D(2020, 3, 8)), (4, 3, D(2020, 3, 8))]))


def test_subscription_answers(subs):
    assert bag(subs.customer_count()) == [(4,)]
    assert bag(subs.churn_after_trial()) == [(1, 25)]
    # pairs of trial and annual rows: 152 + 90 + 7 + 7 days
    assert bag(subs.days_to_annual()) == [(64.0,)]
    # only customer 2 moves from pro monthly to a strictly later basic monthly row
    assert bag(subs.downgrades()) == [(1,)]
    assert bag(subs.plan_snapshot()) == [(0, 0, 0, 3, 1)]


# -- bank ------------------------------------------------------------------------------------------
# Made-up ledger: customer 1 is active in January of two years; customer 2 makes two identical
# deposits and a refund (which counts as money in).
@pytest.fixture(scope="module")
def ledger(spark):
    nodes = frame(spark, "customer_nodes", [(1, 1, 1, D(2021, 1, 1), D(9999, 12, 31))])
    txns = frame(spark, "customer_transactions", [
        (1, D(2021, 1, 3), "deposit", 100), (1, D(2021, 1, 15), "purchase", 30), (1, D(2021, 3, 2), "withdrawal", 50),
        (1, D(2022, 1, 10), "deposit", 20), (2, D(2021, 2, 1), "deposit", 10), (2, D(2021, 2, 1), "deposit", 10),
        (2, D(2021, 2, 20), "purchase", 5), (2, D(2021, 4, 5), "refund", 3)])
    return bank.Bank(nodes, txns)


def test_bank_balances(ledger):
    assert bag(ledger.running_balance()) == [
        (1, D(2021, 1, 3), 100), (1, D(2021, 1, 15), 70), (1, D(2021, 3, 2), 20), (1, D(2022, 1, 10), 40),
        (2, D(2021, 2, 1), 20), (2, D(2021, 2, 20), 15), (2, D(2021, 4, 5), 18)]
    # month numbers merge years: January holds 100 - 30 + 20
    assert bag(ledger.closing_by_month_number()) == [(1, 1, 90), (1, 3, 40), (2, 2, 15), (2, 4, 18)]
    # three of the four month rows rise by over 5%, over two customers
    assert bag(ledger.growth_by_month_number()) == [(150,)]
    months = bag(ledger.closing_balance())
    assert len(months) == 13 + 12
    assert months[0] == (1, D(2021, 1, 1), 70) and months[12] == (1, D(2022, 1, 1), 40)
    assert (1, D(2021, 7, 1), 20) in months and (2, D(2021, 3, 1), 15) in months and months[-1] == (2, D(2022, 1, 1), 18)
    assert bag(ledger.active_customers()) == [(D(2021, 2, 1), 1)]


# -- mart ------------------------------------------------------------------------------------------
# Made-up weekly rows: one-digit days and months, a segment ending in 4, the text 'null', a null
# segment, a zero divisor and a date that does not parse.
@pytest.fixture(scope="module")
def sales(spark):
    return mart.Mart(frame(spark, "weekly_sales", [
        ("4/3/19", "EU", "Retail", "C1", "New", 10, 100), ("4/3/19", "EU", "Shopify", "F4", "Existing", 5, 52),
        ("11/3/19", "EU", "Retail", "null", "Guest", 3, 31), ("2/3/20", "ASIA", "Retail", None, "New", 4, 0),
        ("bad", "ASIA", "Retail", "C2", "New", 0, 5)]))


def test_mart_answers(sales):
    assert bag(sales.weekdays()) == [(1,)]
    missing = [r[0] for r in bag(sales.missing_weeks())]
    assert len(missing) == 51 and 10 not in missing and 11 not in missing
    assert {r["year"]: r["transactions"] for r in sales.yearly_transactions().collect()} == {
        2019: 18, 2020: 4, None: 0}


def test_mart_cleaning_as_given_and_fixed(sales):
    given = {(r["week_date"], r["avg_transaction"], r["age_band"]) for r in sales.cleaned_as_given().collect()}
    assert given == {(D(2019, 3, 4), 10, "Young Adults"), (D(2019, 3, 4), 10, "Unknown"),
                     (D(2019, 3, 11), 10, "Unknown"), (D(2020, 3, 2), 0, "Unknown"), (None, None, "Middle Aged")}
    fixed = {(r["week_date"], r["week_number"], r["segment"], r["age_band"], r["demographic"], r["avg_transaction"])
             for r in sales.cleaned().collect()}
    assert fixed == {(D(2019, 3, 4), 9, "C1", "Young Adults", "Couples", 10.0),
                     (D(2019, 3, 4), 9, "F4", "Retirees", "Families", 10.4),
                     (D(2019, 3, 11), 10, "unknown", "unknown", "unknown", 10.33),
                     (D(2020, 3, 2), 9, "unknown", "unknown", "unknown", 0.0),
                     (None, None, "C2", "Middle Aged", "Couples", None)}


def test_node_moves_merge_runs_and_drop_repeats(spark):
    # made-up allocations: two rows on node 1 merge into one stay, one row is an exact repeat
    nodes = frame(spark, "customer_nodes", [
        (1, 1, 1, D(2021, 1, 1), D(2021, 1, 10)), (1, 1, 1, D(2021, 1, 11), D(2021, 1, 20)),
        (1, 1, 2, D(2021, 1, 21), D(2021, 2, 5)), (1, 1, 2, D(2021, 1, 21), D(2021, 2, 5)),
        (1, 1, 3, D(2021, 2, 6), D(9999, 12, 31)), (2, 4, 5, D(2021, 1, 3), D(9999, 12, 31))])
    txns = frame(spark, "customer_transactions", [(1, D(2021, 1, 3), "deposit", 1)])
    b = bank.Bank(nodes, txns)
    assert bag(b.node_moves()) == [(1, D(2021, 1, 1), 1, 1), (1, D(2021, 2, 1), 1, 1)]
    # closed stays: 19 days on node 1 (01-01 to 01-20) and 15 days on node 2 (01-21 to 02-05)
    stats = b.reallocation_stats_by_stay().collect()
    assert [(r["region_id"], r["avg_days"], r["p_50"], r["p_95"]) for r in stats] == [(1, 17.0, 15, 19)]


def test_plans_at_month_ends(subs):
    # customer 1 is churned from January 2020; 2 and 4 stay on paid plans; 3 is paid from its
    # February changes until it churns in January 2021 (the last month with rows)
    got = {r["month_end"]: (r["trial_customers"], r["paid_customers"], r["churned_customers"])
           for r in subs.paid_customers_monthly().collect()}
    assert len(got) == 13
    assert got[D(2020, 1, 31)] == (0, 1, 1)
    assert got[D(2020, 2, 29)] == (0, 2, 1)
    assert got[D(2020, 3, 31)] == (0, 3, 1)
    assert got[D(2021, 1, 31)] == (0, 2, 2)


def test_sales_before_and_after_a_week(sales):
    # with week 10 as the change: 2019 has 152 in week 9 and 31 in week 10; 2020 only week 9 (0)
    got = bag(sales.before_after(change_week=10))
    assert got == [(2019, 4, 152, 31, -121, -79.61), (2019, 12, 152, 31, -121, -79.61),
                   (2020, 4, 0, 0, 0, None), (2020, 12, 0, 0, 0, None)]


def test_zero_divisors_give_null(spark):
    # made-up weekly rows whose transactions sum to zero for one platform, and an empty event log
    m = mart.Mart(frame(spark, "weekly_sales", [("4/3/19", "EU", "Retail", "C1", "New", 0, 10),
                                                ("4/3/19", "EU", "Shopify", "C1", "New", 2, 10)]))
    got = {r["platform"]: (r["avg_transaction_size"], r["avg_of_row_averages"]) for r in m.avg_transaction().collect()}
    assert got == {"Retail": (None, None), "Shopify": (5.0, 5.0)}
    empty = subscriptions.Subscriptions(frame(spark, "subscriptions", []))
    assert bag(empty.churn_rate()) == [(None,)]
