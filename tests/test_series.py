"""Forecasts, level cuts and activity sketches, against plain versions and held-out weeks. Small series are made up."""

import datetime as dt
import itertools
import math
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizlytics.functions.dates import parse_dmy
from bizlytics.operators.series import cut_levels
from bizlytics.plans import activity
from bizlytics.plans.mart import Mart
from bizlytics.sources.tables import SCHEMAS, read_table
from tests.conftest import data_root


def sales(spark, series):
    """A table of weekly sales from {(region, platform): values}; weeks count from 2020-03-02."""
    rows = [((dt.date(2020, 3, 2) + dt.timedelta(weeks=k)).strftime("%d/%m/%y"), region, platform, None, "New", 1, v)
            for (region, platform), values in series.items() for k, v in enumerate(values) if v is not None]
    return spark.createDataFrame(rows, SCHEMAS["weekly_sales"])


def test_levels_are_the_cheapest_cuts():
    rng = random.Random(2)
    for _ in range(40):
        n = rng.randint(1, 17)
        x = np.array([rng.choice([0, 50]) * (k > n // 2) + rng.random() * 20 for k in range(n)])
        if n < 8:
            assert cut_levels(x, 4, 3) == [0]
            continue
        v = sum((b - a) ** 2 for a, b in zip(x, x[1:])) / (n - 1) / 2
        options = []
        for cuts in range(n // 4):
            for starts in itertools.combinations(range(1, n), cuts):
                edges = [0, *starts, n]
                if all(b - a >= 4 for a, b in zip(edges, edges[1:])):
                    cost = sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:]))
                    options.append((cost + 3 * math.log(n) * v * cuts, cuts, edges[:-1]))
        assert cut_levels(x, 4, 3) == min(options)[2]
    assert cut_levels(np.full(30, 0.1), 4, 3) == [0]


def test_a_region_with_a_shift(spark):
    table = sales(spark, {("Asia", "Retail"): [100, 101, 99, 100, 102, 100, 200, 201, 199, 200], ("Asia", "Shopify"): [0] * 10, ("Europe", "Retail"): [5, None, 7]})
    table = table.union(spark.createDataFrame([("soon", "Asia", "Retail", None, "New", 1, 9)], SCHEMAS["weekly_sales"]))
    week = [dt.date(2020, 3, 2) + dt.timedelta(weeks=k) for k in range(10)]
    got = sorted(map(tuple, Mart(table).level_shifts().collect()))
    assert [r[:3] for r in got] == [("Asia", week[0], week[5]), ("Asia", week[6], week[9]), ("Europe", week[0], week[2])]
    assert [r[3] for r in got] == pytest.approx([602 / 6, 200, 6]) and got[1][4] == pytest.approx(100 * (200 - 602 / 6) / (602 / 6))
    assert got[0][4] is None and got[2][4] is None


def test_forecasts_of_plain_series(spark):
    table = sales(spark, {("Asia", "Retail"): [70] * 9, ("Asia", "Shopify"): [10] * 20 + [90] * 30, ("Europe", "Retail"): [None, 3]})
    got = Mart(table).sales_forecast().collect()
    last = dt.date(2020, 3, 2) + dt.timedelta(weeks=49)
    assert {r["week_date"] for r in got} == {last + dt.timedelta(weeks=k) for k in range(1, 13)} and len(got) == 36
    by_pair = {(r["region"], r["platform"]): r["forecast"] for r in got}
    assert by_pair["Asia", "Retail"] == pytest.approx(70) and by_pair["Europe", "Retail"] == 3
    assert 85 < by_pair["Asia", "Shopify"] <= 90  # follows the new level


def test_forecasts_of_held_out_weeks_are_no_worse_than_the_mean(spark):
    table = read_table(spark, os.path.join(data_root(), "sf0.1"), "weekly_sales")
    dated = table.withColumn("_d", parse_dmy("week_date")).filter("_d is not null")
    cut = dated.agg(F.max("_d")).first()[0] - dt.timedelta(days=84)
    known = table.where(parse_dmy("week_date") <= F.lit(cut))
    weekly = dated.groupBy("region", "platform", F.col("_d").alias("week_date")).agg(F.sum("sales").cast("double").alias("s"))
    means = weekly.where(F.col("week_date") <= F.lit(cut)).groupBy("region", "platform").agg(F.avg("s").alias("m"))
    errors = (Mart(known).sales_forecast().join(weekly, ["region", "platform", "week_date"]).join(means, ["region", "platform"])
              .agg(F.count("*"), F.avg((F.col("forecast") - F.col("s")) ** 2), F.avg((F.col("m") - F.col("s")) ** 2)).first())
    assert errors[0] >= 100 and errors[1] <= 1.1 * errors[2]


def test_active_ranges_stay_close_and_take_late_rows(spark):
    rng = random.Random(9)
    rows = [(rng.randrange(4_000), dt.date(2021, rng.choice([1, 2, 4]), rng.randint(1, 28)), "deposit", 1) for _ in range(20_000)]
    rows += [(9_999, dt.date(2021, 6, 1), "deposit", 1)] * 3
    folder = tempfile.mkdtemp(prefix="activity-") + "/days"
    ledger = spark.createDataFrame(rows, SCHEMAS["customer_transactions"])
    activity.add_activity(ledger.limit(15_000), folder)
    activity.add_activity(ledger.offset(14_000), folder)  # late rows, some of them for the second time
    months = [dt.date(2021, m, 1) for m in (1, 2, 4, 6)]
    got = {(r["from_month"], r["to_month"]): r["customers"] for r in activity.monthly_ranges(activity.daily_activity(spark, folder)).collect()}
    assert set(got) == {(a, b) for a in months for b in months if a <= b}
    for (a, b), n in got.items():
        exact = len({c for c, day, _, _ in rows if a <= day.replace(day=1) <= b})
        assert abs(n - exact) <= max(1, 0.05 * exact)
    assert activity.active_between(spark, folder, dt.date(2021, 5, 2), dt.date(2021, 6, 30)).first()[0] == 1
    assert activity.active_between(spark, folder, dt.date(2022, 5, 2), dt.date(2022, 6, 30)).first()[0] == 0
