"""Deal rows out by key in parts of bounded size.

Spark sizes the parts of a shuffle by their compressed bytes. Where few bytes hold many rows, or each row is worked out
into many, such a part needs far more memory than its size suggests. Parts of so many rows don't grow with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_PART = 200_000
#: Compressed bytes that Spark puts into one part when it joins small parts of a shuffle.
PART_SIZE = "4m"


def parts_for(table: DataFrame, rows: int = ROWS_PER_PART) -> int:
    """How many parts of about ``rows`` rows a stored table fills, one per core at least.

    Counting a Parquet table without filters reads only its files' footers.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // rows))


def session_for(table: DataFrame, rows: int = ROWS_PER_PART) -> SparkSession:
    """A new session with the settings of the table's own, but with shuffles in parts that don't grow with the table.

    It is meant for jobs of many shuffles, where dealing out each by hand would move more rows. The given session stays as it is.
    """
    given = table.sparkSession
    own = given.newSession()
    for name, value in given.conf.getAll.items():
        if own.conf.isModifiable(name):
            own.conf.set(name, value)
    parts = max(parts_for(table, rows), int(given.conf.get("spark.sql.shuffle.partitions")))
    own.conf.set("spark.sql.shuffle.partitions", parts)
    own.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", PART_SIZE)
    return own
