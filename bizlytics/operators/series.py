"""Weekly series: forecasts by smoothing, and cuts into levels."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Shares by which a level follows each new value. With 0, the level is the mean of all values.
SMOOTHING = (0.0, 0.05, 0.1, 0.2, 0.4)
#: How much better than the mean (in squared error) a smoothed level must have done to be preferred.
ADVANTAGE = 0.95


def smoothed_level(values: Column, rates=SMOOTHING) -> Column:
    """The expected next value of a series of numbers (an array in order), null if it is empty.

    The series is walked once for all rates together. Each keeps its level and the squared errors that it
    would have made. The best one gives the result; the first rate, the mean, unless another is clearly better.
    """
    zero = F.struct(F.lit(0.0).alias("level"), F.lit(0.0).alias("error"))
    start = F.struct(F.lit(0).alias("n"), *[zero.alias(f"r{k}") for k in range(len(rates))])

    def step(state: Column, value: Column) -> Column:
        n = state["n"] + 1
        models = []
        for k, rate in enumerate(rates):
            level, miss = state[f"r{k}"]["level"], value - state[f"r{k}"]["level"]
            share = F.greatest(F.lit(rate), 1.0 / n)  # a young level is the mean of what there is
            first = state["n"] == 0
            models.append(F.struct(F.when(first, value).otherwise(level + share * miss).alias("level"),
                                   F.when(first, F.lit(0.0)).otherwise(state[f"r{k}"]["error"] + miss * miss).alias("error")).alias(f"r{k}"))
        return F.struct(n.alias("n"), *models)

    def best(state: Column) -> Column:
        ranked = [F.struct((state[f"r{k}"]["error"] * (ADVANTAGE if k == 0 else 1.0)).alias("error"), F.lit(k).alias("k"),
                           state[f"r{k}"]["level"].alias("level")) for k in range(len(rates))]
        return F.when(state["n"] > 0, F.array_min(F.array(*ranked))["level"])

    return F.aggregate(values, start, step, best)


def cut_levels(values: np.ndarray, least: int, price: float) -> list[int]:
    """Where the levels of a series start, so that squared distances from each level's mean plus ``price`` times
    ln(n) times the usual noise per cut are least; of equally good cuts, the fewest.

    A level has ``least`` values or more. The noise is half the mean squared difference between neighbours.
    """
    n = len(values)
    if n < 2 * least:
        return [0]
    x = values - values.mean()
    penalty = price * math.log(n) * (np.diff(values) ** 2).mean() / 2
    sums, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))
    cost, cuts, start = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0], cuts[0] = -penalty, -1  # the first level has no cut
    for end in range(least, n + 1):
        at = np.arange(end - least + 1)
        spread = squares[end] - squares[at] - (sums[end] - sums[at]) ** 2 / (end - at)
        total = cost[at] + np.maximum(spread, 0) + penalty
        best = np.flatnonzero(total == total.min())
        k = best[np.argmin(cuts[best])]
        cost[end], cuts[end], start[end] = total[k], cuts[k] + 1, k
    starts, end = [], n
    while end:
        end = int(start[end])
        starts.append(end)
    return starts[::-1]


def level_shifts(df: DataFrame, key: str, date: str, value: str, least: int = 4, price: float = 3.0) -> DataFrame:
    """Levels of each key's series: key, from_date, to_date, mean and change in percent from the level before.

    ``df`` has one row per key and date, so a series is as long as the calendar, however many rows it sums up.
    """
    def levels(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(date)
        values, dates = rows[value].to_numpy(float), rows[date].to_numpy()
        starts = cut_levels(values, least, price)
        spans = list(zip(starts, [*starts[1:], len(values)], strict=True))
        means = [values[a:b].mean() for a, b in spans]
        change = [None] + [100 * (new - old) / old if old else None for old, new in zip(means, means[1:], strict=False)]
        return pd.DataFrame({key: rows[key].iloc[0], "from_date": [dates[a] for a, _ in spans], "to_date": [dates[b - 1] for _, b in spans],
                             "mean": means, "change": pd.array(change, "Float64")})

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, date, value).groupBy(key).applyInPandas(
        levels, f"`{key}` {kind}, from_date date, to_date date, mean double, change double")
