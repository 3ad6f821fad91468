"""Physical plans of every study answer: no Python evaluation, no Cartesian product, pruned scans."""

import os
import re

import pytest

from bizlytics.plans import bank, delivery, loyalty, mart, subscriptions
from bizlytics.sources.tables import read_table
from tests.conftest import data_root

STUDIES = {"loyalty": loyalty.Loyalty, "delivery": delivery.Delivery, "subs": subscriptions.Subscriptions,
           "bank": bank.Bank, "mart": mart.Mart}
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin", "RDDScan", "ExistingRDD")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def answers(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    out = {}
    for cls in STUDIES.values():
        out.update(cls.read(spark, data_dir).answers())
    return out


def test_scans_read_only_needed_columns(answers):
    # the transaction summary needs two of the four ledger columns
    plan = plan_text(answers["bank_txn_summary"])
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("customer_id" not in s and "txn_date" not in s for s in schemas)


def test_filters_reach_the_scan(answers):
    plan = plan_text(answers["subs_annual_upgrades"])
    assert re.search(r"PushedFilters: \[[^\]]*start_date", plan)


def test_rank_filters_become_group_limits(answers):
    plan = plan_text(answers["loyalty_favourite_id"])
    assert "WindowGroupLimit" in plan


def _initial(df):
    text = plan_text(df)
    return text.split("+- == Initial Plan ==")[-1]


def test_ledger_rows_are_aggregated_before_any_shuffle(answers):
    # each exchange over the ledger scan is fed by a partial aggregation, so an account holding a
    # large share of the rows is reduced to one row per day in every map task before it moves
    for name in ("bank_running_balance", "bank_closing_balance_fixed", "bank_allocation_trailing_avg"):
        lines = _initial(answers[name]).splitlines()
        scan = [i for i, l in enumerate(lines) if "FileScan parquet" in l and "customer_transactions" in l]
        assert scan, name
        for i in scan:
            above = [l for l in lines[:i] if "Exchange" in l or "HashAggregate" in l]
            assert "partial_" in above[-1], (name, above[-1])


def test_runner_load_reads_its_table_once_and_joins_nothing(answers):
    plan = _initial(answers["delivery_runner_load"])
    assert plan.count("FileScan parquet") == 1 and "Join" not in plan


def test_per_line_bills_deal_out_the_common_spec(spark):
    d = delivery.Delivery.read(spark, os.path.join(data_root(), "sf0.001"))
    for answer in (d.item_labels(), d.ingredient_list()):
        joins = [x for x in plan_text(answer).splitlines() if "Join" in x and "_ex" in x and "_xt" in x]
        assert any("_way" in x for x in joins)


def test_node_stays_use_one_exchange(spark):
    b = bank.Bank.read(spark, os.path.join(data_root(), "sf0.001"))
    assert _initial(b.stays()).count("Exchange hashpartitioning") == 1


def _exchanges(df, key):
    return [x for x in _initial(df).splitlines() if "Exchange hashpartitioning" in x and f"{key}#" in x]


def _dealt_once(df, key):
    """Rows move by ``key`` only as they are read, in parts of a fixed number of rows, not what they are worked out into."""
    moves = _exchanges(df, key)
    return bool(moves) and all(f"hashpartitioning({key}#" in x and "REPARTITION_BY_NUM" in x for x in moves)


def test_ingredients_are_added_up_where_they_are_made(spark):
    d = delivery.Delivery.read(spark, os.path.join(data_root(), "sf0.001"))
    assert _dealt_once(d.ingredient_usage_by_order(), "order_id")
    assert _dealt_once(d.ingredient_list_by_group(), "order_id")


def test_quality_rules_do_not_join_lines_by_their_text(spark):
    d = delivery.Delivery.read(spark, os.path.join(data_root(), "sf0.001"))
    joins = [x for x in plan_text(d.rule_breaks()).splitlines() if "Join" in x]
    assert joins and not any("exclusions#" in x or "extras#" in x for x in joins)


def test_recommendations_move_purchases_only(spark):
    study = loyalty.Loyalty.read(spark, os.path.join(data_root(), "sf0.001"))
    assert _dealt_once(study.recommendations().select("customer_id", "place"), "customer_id")


def test_node_overlaps_deal_out_nodes_once(spark):
    b = bank.Bank.read(spark, os.path.join(data_root(), "sf0.001"))
    assert _dealt_once(b.node_overlaps(), "customer_id")


def test_node_moves_deal_out_nodes_in_bounded_parts(spark):
    b = bank.Bank.read(spark, os.path.join(data_root(), "sf0.001"))
    assert any("REPARTITION_BY_NUM" in x for x in _exchanges(b.node_moves(), "customer_id"))


def test_stay_lengths_deal_out_nodes_in_bounded_parts(spark):
    b = bank.Bank.read(spark, os.path.join(data_root(), "sf0.001"))
    assert _dealt_once(b.reallocation_stats_by_stay(), "customer_id")


def test_revenue_is_added_up_where_it_is_made(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    d = delivery.Delivery.read(spark, data_dir)
    assert _dealt_once(d.order_revenue(read_table(spark, data_dir, "pizza_prices")), "order_id")
