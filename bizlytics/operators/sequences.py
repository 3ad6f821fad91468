"""Sequences of items that many entities follow in the same order."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Longest sequences looked for: the largest number that the search takes.
ANY_LENGTH = 2**31 - 1
#: Keys whose events are searched in one task.
KEYS_PER_PART = 5_000


def frequent_sequences(events: DataFrame, key: str, item: str, day: str, min_support: float) -> DataFrame:
    """All sequences of two or more items that at least ``min_support`` of all keys follow: items, followers, support.

    A key follows a sequence if it has the items on later and later days. Each key's days are put in one row,
    which holds an item at most once a day, however many events there are. The search then stays with these rows
    and only exchanges how many keys follow each sequence.
    """
    total = max(events.select(key).distinct().count(), 1)
    parts = max(events.sparkSession.sparkContext.defaultParallelism, -(-total // KEYS_PER_PART))
    days = events.groupBy(key, day).agg(F.collect_set(item).alias("_items"))
    placed = F.when(F.col(key).isNotNull() & F.col(day).isNotNull(), F.struct(F.col(day).alias("day"), F.col("_items").alias("items")))
    histories = days.repartition(parts, key).groupBy(key).agg(F.sort_array(F.collect_list(placed)).alias("_days")).select(F.col("_days.items").alias("sequence"))
    # The least number of followers is rounded up there, so a hair less is asked for, and exact shares are compared below.
    search = PrefixSpan(minSupport=min_support * (1 - 1e-9), maxPatternLength=ANY_LENGTH, maxLocalProjDBSize=1)
    found = search.findFrequentSequentialPatterns(histories)
    one_a_day = (F.size("sequence") > 1) & F.forall("sequence", lambda items: F.size(items) == 1)
    return (found.filter(one_a_day).select(F.flatten("sequence").alias("items"), F.col("freq").alias("followers"), (F.col("freq") / F.lit(float(total))).alias("support"))
                 .filter(F.col("support") >= min_support))
