"""Streams: files arriving over time, stops and restarts, and the batch totals."""

import datetime as dt
import os
import re
import tempfile
from collections import defaultdict

import pyarrow.parquet as pq

from bizlytics.sources.tables import SCHEMAS
from bizlytics.streaming import withdrawal_alerts
from bizlytics.streaming.live_balance import compact_balances, current_balances, run_live_balance
from tests.conftest import data_root


def _batch_totals(table):
    totals = defaultdict(int)
    for c, typ, amt in zip(table["customer_id"].to_pylist(), table["txn_type"].to_pylist(),
                           table["txn_amount"].to_pylist()):
        totals[c] += -amt if typ in ("purchase", "withdrawal") else amt
    return dict(totals)


def test_restart_picks_up_new_files_without_double_counting(spark):
    txns = pq.read_table(os.path.join(data_root(), "odd", "customer_transactions.parquet"))
    n = txns.num_rows
    parts = [txns.slice(0, n // 3), txns.slice(n // 3, n // 3), txns.slice(2 * (n // 3))]
    run = tempfile.mkdtemp(prefix="live-balance-")
    source, checkpoint, out = (os.path.join(run, d) for d in ("source", "checkpoint", "balances"))
    os.makedirs(source)
    for i in (0, 1):
        pq.write_table(parts[i], os.path.join(source, f"part-{i}.parquet"))

    run_live_balance(spark, source, checkpoint, out, pattern="part-*.parquet", files_per_batch=1)
    first = {r["customer_id"]: r["balance"] for r in current_balances(spark, out).collect()}
    assert first == _batch_totals(txns.slice(0, 2 * (n // 3)))

    # a restart with no new files changes nothing
    run_live_balance(spark, source, checkpoint, out, pattern="part-*.parquet", files_per_batch=1)
    assert {r["customer_id"]: r["balance"] for r in current_balances(spark, out).collect()} == first

    # a file arriving after the stop is picked up on restart, and only it
    pq.write_table(parts[2], os.path.join(source, "part-2.parquet"))
    run_live_balance(spark, source, checkpoint, out, pattern="part-*.parquet", files_per_batch=1)
    final = {r["customer_id"]: r["balance"] for r in current_balances(spark, out).collect()}
    assert final == _batch_totals(txns)


def test_compacted_snapshot_plus_newer_batches_equals_the_full_history(spark):
    txns = pq.read_table(os.path.join(data_root(), "odd", "customer_transactions.parquet"))
    n = txns.num_rows
    run = tempfile.mkdtemp(prefix="live-compact-")
    source, checkpoint, out, snaps = (os.path.join(run, d) for d in ("source", "checkpoint", "balances", "snapshots"))
    os.makedirs(source)
    pq.write_table(txns.slice(0, n // 2), os.path.join(source, "part-0.parquet"))
    run_live_balance(spark, source, checkpoint, out, pattern="part-*.parquet")
    upto = compact_balances(spark, out, snaps)
    pq.write_table(txns.slice(n // 2), os.path.join(source, "part-1.parquet"))
    run_live_balance(spark, source, checkpoint, out, pattern="part-*.parquet")
    with_snapshot = current_balances(spark, out, snaps)
    assert {r["customer_id"]: r["balance"] for r in with_snapshot.collect()} == _batch_totals(txns)
    # batch folders the snapshot covers are pruned from the scan
    plan = with_snapshot._jdf.queryExecution().executedPlan().toString()
    assert upto is not None and re.search(r"PartitionFilters: \[[^\]]*batch_id", plan)


def test_alerts_follow_late_rows_and_restarts_without_stream_state(spark, scratch):
    # transactions made up for the test
    root = os.path.join(scratch, "alerts")
    source, checkpoint, out = (os.path.join(root, x) for x in ("in", "checkpoint", "out"))

    def arrive(*rows):
        df = spark.createDataFrame([(c, dt.date(2021, 1, d), t, a) for c, d, t, a in rows], SCHEMAS["customer_transactions"])
        df.coalesce(1).write.mode("append").parquet(source)

    def alerts():
        withdrawal_alerts.run_alerts(spark, source, checkpoint, out, "*.parquet", files_per_batch=1, limit=100)
        return {(r.customer_id, r.txn_date.day): r.withdrawn for r in withdrawal_alerts.current_alerts(spark, out).collect()}

    arrive((1, 10, "withdrawal", 60), (1, 10, "withdrawal", 60), (2, 10, "withdrawal", 100), (2, 11, "deposit", 500))
    arrive((1, 16, "withdrawal", 1), (1, 17, "withdrawal", 90))
    assert alerts() == {(1, 10): 120, (1, 16): 121}
    arrive((1, 11, "withdrawal", 10), (2, 4, "withdrawal", 1))
    assert alerts() == {(1, 10): 120, (1, 11): 130, (1, 16): 131, (1, 17): 101, (2, 10): 101}
    assert not os.path.exists(os.path.join(checkpoint, "state"))
