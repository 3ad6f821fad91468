"""Operators against plain-Python brute force on small, made-up rows with ties, repeats and nulls."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from bizlytics.operators.calendar import missing_values
from bizlytics.operators.intervals import peak_load
from bizlytics.operators.journeys import (first_and_next_other, first_states, ordered_pair_count, ordered_pairs,
                                          pair_gap_stats, pair_gap_totals, state_as_of)
from bizlytics.operators.ledger import (balance_segments, daily_balances, monthly_balances, signed_amount,
                                        trailing_mean_by_month)
from bizlytics.operators.lists import group_item_quantities, join_specs, spec_bill
from bizlytics.operators.metrics import conditional_counts, discrete_percentiles, score_points, share_of_total
from bizlytics.operators.ranking import keep_global_max, most_frequent, nearest_events, top_k, top_per_group

D = dt.date


def rows(df, *cols):
    return sorted(tuple(r[c] for c in (cols or df.columns)) for r in df.collect())


# -- ranking -------------------------------------------------------------------------------------
def test_top_per_group_keeps_ties_and_row_number_does_not(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 5), ("b", 3), ("c", None)], "k string, v int")
    tied = top_per_group(df, ["k"], ["v"], n=1, ties=True)
    assert rows(tied) == [("a", 1), ("a", 1), ("b", 3), ("c", None)]
    single = top_per_group(df, ["k"], ["v"], n=1, ties=False)
    assert sorted(r["k"] for r in single.collect()) == ["a", "b", "c"]


def test_most_frequent_keeps_every_modal_item(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("a", 2), ("a", 1), ("a", 3), ("b", 7)], "k string, item int")
    assert rows(most_frequent(df, ["k"], "item")) == [("a", 1, 2), ("a", 2, 2), ("b", 7, 1)]
    assert rows(most_frequent(df, [], "item")) == [(1, 2), (2, 2)]


def test_keep_global_max_and_top_k(spark):
    df = spark.createDataFrame([(1, 5), (2, 9), (3, 9), (4, 1)], "id int, n int")
    assert rows(keep_global_max(df, "n")) == [(2, 9), (3, 9)]
    assert rows(top_k(df, [F.col("n").desc(), F.col("id").asc()], 1)) == [(2, 9)]
    assert keep_global_max(df.filter("n > 100"), "n").count() == 0


def test_nearest_events_forward_backward_and_repeats(spark):
    ev = spark.createDataFrame([
        ("a", D(2021, 1, 1), 1), ("a", D(2021, 1, 5), 2), ("a", D(2021, 1, 5), 2), ("a", D(2021, 1, 7), 3),
        ("a", D(2021, 1, 3), 9), ("b", D(2021, 1, 2), 4), ("c", D(2021, 1, 9), 5)],
        "k string, t date, item int")
    anchors = spark.createDataFrame([("a", D(2021, 1, 3)), ("b", D(2021, 1, 2)), ("d", D(2021, 1, 1))],
                                    "k string, at date")
    fwd = nearest_events(ev, anchors, "k", "t", "at", "forward")
    assert rows(fwd, "k", "t", "item") == [("a", D(2021, 1, 5), 2), ("a", D(2021, 1, 5), 2)]
    back = nearest_events(ev, anchors, "k", "t", "at", "backward")
    assert rows(back, "k", "t", "item") == [("a", D(2021, 1, 1), 1)]
    incl = nearest_events(ev, anchors, "k", "t", "at", "backward", inclusive=True)
    assert rows(incl, "k", "t", "item") == [("a", D(2021, 1, 3), 9), ("b", D(2021, 1, 2), 4)]
    with pytest.raises(ValueError):
        nearest_events(ev, anchors, "k", "t", "at", "sideways")


# -- metrics -------------------------------------------------------------------------------------
def test_conditional_counts_treat_null_as_false(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("a", 3), ("b", None)], "k string, v int")
    out = conditional_counts(df, ["k"], {"big": F.col("v") > 1, "small": F.col("v") <= 1})
    assert rows(out) == [("a", 1, 1), ("b", 0, 0)]


def test_score_points_first_matching_rule(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", 2, 10), ("b", 1, 5)], "k string, p int, amount int")
    out = score_points(df, ["k"], "amount", [(F.col("p") == 1, 20), (F.col("p") >= 1, 15)], 10)
    assert rows(out) == [("a", 350), ("b", 100)]


def _disc_percentile(values, p):
    vs = sorted(values)
    for i, v in enumerate(vs, 1):
        if i / len(vs) >= p - 1e-12:
            return v


def test_discrete_percentiles_match_brute_force(spark):
    rng = random.Random(7)
    data = [(g, rng.choice([0, 1, 1, 2, 5, 8, 13, 13, 30])) for g in range(4) for _ in range(rng.randint(1, 60))]
    data.append((9, None))
    df = spark.createDataFrame(data, "g int, v int")
    ps = {"p_50": 0.5, "p_80": 0.8, "p_95": 0.95, "p_100": 1.0}
    out = {r["g"]: r for r in discrete_percentiles(df, ["g"], "v", ps, mean_col="mean").collect()}
    groups = defaultdict(list)
    for g, v in data:
        if v is not None:
            groups[g].append(v)
    assert set(out) == set(groups)
    for g, vs in groups.items():
        for name, p in ps.items():
            assert out[g][name] == _disc_percentile(vs, p), (g, name)
        assert out[g]["mean"] == pytest.approx(sum(vs) / len(vs))


def test_share_of_total_sums_to_one_hundred(spark):
    df = spark.createDataFrame([("x", "a", 1), ("x", "b", 2), ("x", "c", 5), ("y", "a", 3)], "g string, c string, m int")
    out = share_of_total(df, ["g"], "m", scale=4).groupBy("g").agg(F.sum("percentage").alias("s")).collect()
    assert all(abs(r["s"] - 100) < 1e-3 for r in out)


# -- journeys ------------------------------------------------------------------------------------
EVENTS = [
    (1, D(2020, 1, 1), 0), (1, D(2020, 1, 8), 1), (1, D(2020, 2, 1), 3), (1, D(2020, 3, 1), 1), (1, D(2020, 3, 1), 1),
    (1, D(2020, 5, 20), 3), (2, D(2020, 1, 1), 0), (2, D(2020, 1, 8), 4), (3, D(2020, 6, 1), 3), (3, D(2020, 6, 1), 0),
    (3, D(2020, 9, 1), 0), (4, D(2020, 1, 1), 0), (4, D(2020, 1, 1), 0),
]


@pytest.fixture()
def events(spark):
    return spark.createDataFrame(EVENTS, "k bigint, t date, s int")


def test_first_states_and_next_other(events):
    firsts = {r["k"]: (r["state_1"], r["state_2"]) for r in first_states(events, "k", "t", "s").collect()}
    assert firsts == {1: (0, 1), 2: (0, 4), 3: (0, 3), 4: (0, 0)}
    nxt = {r["k"]: (r["first_state"], r["next_state"]) for r in first_and_next_other(events, "k", "t", "s", 0).collect()}
    assert nxt == {1: (0, 1), 2: (0, 4), 3: (0, 3), 4: (0, None)}


def test_state_as_of(events):
    out = {r["k"]: r["s"] for r in state_as_of(events, "k", "t", "s", D(2020, 3, 1)).collect()}
    assert out == {1: 1, 2: 4, 4: 0}


def _pairs(src, dst, strict=True):
    by = defaultdict(list)
    for k, t, s in EVENTS:
        by[k].append((t, s))
    out = []
    for k, evs in by.items():
        for ta, sa in evs:
            for tb, sb in evs:
                if sa == src and sb == dst and (ta < tb or not strict):
                    out.append((k, ta, tb))
    return out


def test_ordered_pairs_and_counts_match_self_join(events):
    expected = _pairs(1, 3)
    assert rows(ordered_pairs(events, "k", "t", "s", 1, 3), "k", "date1", "date2") == sorted(expected)
    counts = Counter(k for k, _, _ in expected)
    assert {r["k"]: r["pairs"] for r in ordered_pair_count(events, "k", "t", "s", 1, 3).collect()} == dict(counts)


def test_pair_gap_totals_and_buckets_match_self_join(events):
    pairs = _pairs(0, 3, strict=False)
    per = defaultdict(lambda: [0, 0])
    for k, ta, tb in pairs:
        per[k][0] += 1
        per[k][1] += (tb - ta).days
    got = {r["k"]: [r["pairs"], r["gap_sum"]] for r in pair_gap_totals(events, "k", "t", "s", 0, 3).collect()
           if r["pairs"]}
    assert got == dict(per)
    buckets = [(0, 30, "near"), (31, 200, "far")]
    want = Counter()
    gaps = Counter()
    for k, ta, tb in pairs:
        d = (tb - ta).days
        label = "near" if 0 <= d <= 30 else "far" if 31 <= d <= 200 else "other"
        want[(k, label)] += 1
        gaps[(k, label)] += d
    got = defaultdict(lambda: (0, 0))
    for r in pair_gap_stats(events, "k", "t", "s", 0, 3, buckets, "other").collect():
        n, g = got[(r["k"], r["label"])]
        got[(r["k"], r["label"])] = (n + r["pairs"], g + r["gap_sum"])
    assert dict(got) == {key: (want[key], gaps[key]) for key in want}


# -- ledger --------------------------------------------------------------------------------------
LEDGER = [
    (1, D(2021, 1, 3), "deposit", 100), (1, D(2021, 1, 3), "purchase", 30), (1, D(2021, 1, 3), "purchase", 30),
    (1, D(2021, 3, 9), "withdrawal", 200), (1, D(2021, 1, 20), "deposit", 0), (2, D(2021, 2, 1), "deposit", 50),
    (2, D(2021, 2, 28), "refund", 5), (3, D(2021, 4, 30), "deposit", 7),
]


def _signed(typ, amt):
    return -amt if typ in ("purchase", "withdrawal") else amt


@pytest.fixture()
def ledger(spark):
    return spark.createDataFrame(LEDGER, "k bigint, d date, typ string, amt int")


def _daily_truth():
    net = defaultdict(int)
    for k, d, typ, amt in LEDGER:
        net[(k, d)] += _signed(typ, amt)
    bal, run = {}, defaultdict(int)
    for k, d in sorted(net):
        run[k] += net[(k, d)]
        bal[(k, d)] = run[k]
    return bal


def test_daily_balances_match_brute_force(ledger):
    out = daily_balances(ledger, "k", "d", signed_amount("typ", "amt"))
    assert {(r["k"], r["d"]): r["balance"] for r in out.collect()} == _daily_truth()


def _month_starts(a, b):
    m = D(a.year, a.month, 1)
    while m <= b:
        yield m
        m = D(m.year + (m.month == 12), m.month % 12 + 1, 1)


def test_monthly_balances_fill_idle_months(ledger):
    out = monthly_balances(ledger, "k", "d", signed_amount("typ", "amt"), D(2021, 4, 1))
    got = {(r["k"], r["month_start"]): (r["closing_balance"], r["peak_balance"]) for r in out.collect()}
    daily = _daily_truth()
    want = {}
    for k in {k for k, _ in daily}:
        days = sorted(d for kk, d in daily if kk == k)
        prev = None
        for m in _month_starts(days[0], D(2021, 4, 1)):
            in_month = [daily[(k, d)] for d in days if (d.year, d.month) == (m.year, m.month)]
            upto = [daily[(k, d)] for d in days if d < _next_month(m)]
            closing = upto[-1]
            peak = max(([prev] if prev is not None else []) + in_month) if in_month else closing
            want[(k, m)] = (closing, peak)
            prev = closing
    assert got == want


def _next_month(m):
    return D(m.year + (m.month == 12), m.month % 12 + 1, 1)


def test_trailing_mean_matches_daily_expansion(ledger):
    days = daily_balances(ledger, "k", "d", signed_amount("typ", "amt"))
    horizon = D(2021, 4, 29)
    segs = balance_segments(days, "k", "d", horizon)
    out = trailing_mean_by_month(segs, "k", D(2021, 2, 1), D(2021, 4, 1), 30)
    got = {(r["k"], r["month_start"]): r["mean_balance"] for r in out.collect()}
    daily = _daily_truth()
    want = {}
    for k in {k for k, _ in daily}:
        first = min(d for kk, d in daily if kk == k)
        for m in _month_starts(D(2021, 2, 1), D(2021, 4, 1)):
            vals = []
            for i in range(30, 0, -1):
                day = m - dt.timedelta(days=i)
                if first <= day <= horizon:
                    vals.append([v for (kk, d), v in sorted(daily.items()) if kk == k and d <= day][-1])
            if vals:
                want[(k, m)] = sum(vals) / len(vals)
    assert set(got) == set(want)
    for key in want:
        assert got[key] == pytest.approx(want[key])


# -- lists ---------------------------------------------------------------------------------------
RECIPES = {1: [1, 2, 3, 2], 2: [4, 10]}
NAMES = {1: "Basil", 2: "Kale", 3: "Feta", 4: "Bacon", 10: "BBQ"}
LINES = [  # (order, pizza, exclusions, extras), identical lines included
    (1, 1, [], []), (1, 1, [], []), (1, 1, [2], [2, 2, 99]), (2, 2, [10, 10], [1]), (3, 2, [4, 10], []),
    (3, 7, [], [3]), (4, 1, [99], [4]),
]


def _line_bill(pizza, ex, xt):
    c = Counter(i for i in RECIPES.get(pizza, []) if i not in ex)
    c.update(xt)
    return {i: n for i, n in c.items() if n > 0 and i in NAMES}


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "order_id bigint, pizza_id bigint, ex array<bigint>, xt array<bigint>")


def test_spec_bill_matches_per_line_brute_force(spark, lines):
    items = spark.createDataFrame([(p, i, n) for p, ids in RECIPES.items() for i, n in Counter(ids).items()],
                                  "pizza_id bigint, item_id bigint, qty bigint")
    specs = lines.distinct()
    out = spec_bill(specs, ["order_id", "pizza_id", "ex", "xt"], "pizza_id", items, "ex", "xt")
    got = Counter()
    for r in out.collect():
        got[(r["order_id"], r["pizza_id"], tuple(r["ex"]), tuple(r["xt"]), r["item_id"])] += r["qty"]
    want = Counter()
    for o, p, ex, xt in set((o, p, tuple(ex), tuple(xt)) for o, p, ex, xt in LINES):
        c = Counter(i for i in RECIPES.get(p, []) if i not in ex)
        c.update(xt)
        for i, n in c.items():
            if n > 0:
                want[(o, p, ex, xt, i)] += n
    assert got == want


def test_join_specs_keeps_every_line_once(spark, lines):
    specs = lines.select("pizza_id", "ex", "xt").distinct().withColumn("text", F.concat_ws("/", "pizza_id", F.to_json("ex"), F.to_json("xt")))
    out = join_specs(lines, specs, ["pizza_id", "ex", "xt"], (F.size("ex") == 0) & (F.size("xt") == 0), F.col("order_id"), ways=3)
    assert out.count() == len(LINES)
    assert out.filter(F.col("text") != F.concat_ws("/", "pizza_id", F.to_json("ex"), F.to_json("xt"))).isEmpty()


def test_group_bill_removes_for_the_whole_group(spark, lines):
    recipes = spark.createDataFrame(list(RECIPES.items()), "pizza_id bigint, ids array<bigint>")
    with_base = lines.join(recipes, "pizza_id", "left").withColumn(
        "ids", F.coalesce("ids", F.array().cast("array<bigint>")))
    out = group_item_quantities(with_base, ["order_id", "pizza_id"], F.col("ids"), F.col("ex"), F.col("xt"))
    got = {(r["order_id"], r["pizza_id"], r["item_id"]): r["qty"] for r in out.collect()}
    want = Counter()
    groups = defaultdict(list)
    for o, p, ex, xt in LINES:
        groups[(o, p)].append((ex, xt))
    for (o, p), ls in groups.items():
        removed = {i for ex, _ in ls for i in ex}
        for _ in ls:
            for i in RECIPES.get(p, []):
                if i not in removed:
                    want[(o, p, i)] += 1
        for _, xt in ls:
            for i in xt:
                want[(o, p, i)] += 1
    assert got == {k: v for k, v in want.items() if v > 0}


# -- calendar ------------------------------------------------------------------------------------
def test_missing_values_ignores_nulls(spark):
    df = spark.createDataFrame([(1,), (3,), (None,), (3,), (6,)], "w int")
    assert sorted(r[0] for r in missing_values(df, "w", 1, 6).collect()) == [2, 4, 5]


def test_states_at_month_ends_match_brute_force(events):
    from bizlytics.operators.journeys import states_at_month_ends
    out = states_at_month_ends(events, "k", "t", "s", D(2020, 10, 1))
    got = {(r["k"], r["month_end"]): r["s"] for r in out.collect()}
    want = {}
    for k in {e[0] for e in EVENTS}:
        rows_k = sorted((t, s) for kk, t, s in EVENTS if kk == k)
        m = D(rows_k[0][0].year, rows_k[0][0].month, 1)
        while m <= D(2020, 10, 1):
            end = _next_month(m) - dt.timedelta(days=1)
            upto = [s for t, s in rows_k if t <= end]
            if upto:
                want[(k, end)] = upto[-1]
            m = _next_month(m)
    assert got == want


def test_split_by_anchor_before_after_and_unanchored(spark):
    from bizlytics.operators.ranking import split_by_anchor
    ev = spark.createDataFrame([("a", D(2021, 1, 1), 2), ("a", D(2021, 1, 5), 3), ("a", D(2021, 1, 9), 4),
                                ("b", D(2021, 1, 2), 5), ("c", D(2021, 1, 9), 1)], "k string, t date, n int")
    anchors = spark.createDataFrame([("a", D(2021, 1, 5)), ("c", D(2021, 1, 1))], "k string, at date")
    out = split_by_anchor(ev, anchors, "k", "t", "at", {"n": F.col("n")})
    assert rows(out) == [("a", 2, 7), ("b", 5, None), ("c", None, 1)]
    dropped = split_by_anchor(ev, anchors, "k", "t", "at", {"n": F.col("n")}, unanchored="drop")
    assert rows(dropped) == [("a", 2, 7), ("c", None, 1)]


def test_qualifying_entities_counts_per_period(spark):
    from bizlytics.operators.metrics import qualifying_entities
    df = spark.createDataFrame([(1, 1, "d"), (1, 1, "d"), (1, 1, "p"), (2, 1, "d"), (2, 1, "p"), (1, 2, "d"),
                                (1, 2, "d"), (1, 2, "w")], "k int, m int, typ string")
    out = qualifying_entities(df, "k", F.col("m"), {"dep": F.col("typ") == "d", "deb": F.col("typ").isin("p", "w")},
                              (F.col("dep") >= 2) & (F.col("deb") >= 1))
    assert rows(out) == [(1, 1), (2, 1)]


def test_bucket_and_duration_stats(spark):
    from bizlytics.operators.metrics import bucket_stats, duration_stats
    df = spark.createDataFrame([(5,), (10,), (40,), (-3,), (None,)], "v int")
    got = {r["bucket"]: (r["rows"], r["mean"]) for r in bucket_stats(df, "v", [(0, 30, "low"), (31, 60, "mid")], "other").collect()}
    assert got == {"low": (2, 7.5), "mid": (1, 40.0), "other": (1, -3.0)}
    spans = spark.createDataFrame([(1, D(2021, 1, 1), D(2021, 1, 11)), (1, D(2021, 1, 1), D(2021, 1, 2)),
                                   (1, D(2021, 1, 3), D(9999, 12, 31)), (2, D(2021, 1, 1), None)],
                                  "g int, s date, e date")
    out = duration_stats(spans, ["g"], "s", "e", D(9999, 12, 31), {"p_50": 0.5}).collect()
    assert [(r["g"], r["p_50"], r["mean_days"]) for r in out] == [(1, 1, 5.5)]


def test_dataframe_cleaning_helpers(spark):
    from bizlytics.functions.text import DISTANCE_UNITS, normalize_nulls, parse_measures
    from bizlytics.sources.tables import conform
    df = spark.createDataFrame([("null", "20km"), ("", "13.4 km"), ("x", "unknown")], "a string, d string")
    assert [r["a"] for r in normalize_nulls(df, ["a"]).collect()] == [None, None, "x"]
    parsed = parse_measures(df, {"d": DISTANCE_UNITS}, suffix="_km").collect()
    assert [None if r["d_km"] is None else float(r["d_km"]) for r in parsed] == [20.0, 13.4, None]
    raw = spark.createDataFrame([("7", "2021-01-03", "deposit", "12"), ("8", "bad", "purchase", "x")],
                                "customer_id string, txn_date string, txn_type string, txn_amount string")
    typed = conform(raw.select("txn_amount", "txn_type", "txn_date", "customer_id"), "customer_transactions")
    assert typed.columns == ["customer_id", "txn_date", "txn_type", "txn_amount"]
    assert [tuple(r) for r in typed.collect()] == [(7, D(2021, 1, 3), "deposit", 12), (8, None, "purchase", None)]


def test_peak_load_of_odd_intervals(spark):
    def at(hour, minute=0):
        return dt.datetime(2021, 1, 1, hour, minute)

    intervals = [("a", at(1), at(3)), ("a", at(1), at(3)), ("a", at(2, 30), at(2, 40)), ("a", at(3), at(4)),  # a repeat, and one that starts as others end
                 (None, at(2, 35), at(9)), (None, at(5), at(5)), ("b", at(2, 10), None), ("c", None, at(8)), ("d", None, None)]
    df = spark.createDataFrame(intervals, "k string, s timestamp_ntz, e timestamp_ntz")
    got = Counter(tuple(r) for r in peak_load(df, "k", "s", "e").collect())
    assert got == Counter([("a", 4, 3, at(2, 30)), (None, 2, 1, at(2, 35)), ("b", 1, 0, at(2, 10)), ("c", 0, 0, at(8)), (None, 7, 5, at(2, 35))])
    assert peak_load(df.filter("false"), "k", "s", "e").isEmpty()
