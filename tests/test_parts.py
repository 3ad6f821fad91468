"""Parts of bounded size."""

from bizlytics.operators.parts import parts_for, session_for


def test_parts_grow_with_the_rows(spark):
    cores = spark.sparkContext.defaultParallelism
    assert parts_for(spark.range(10), rows=100) == cores
    assert parts_for(spark.range(100 * cores + 1), rows=100) == cores + 1


def test_session_for_bounds_parts_and_leaves_the_given_session_alone(spark, tmp_path):
    spark.range(2500).write.parquet(str(tmp_path / "rows"))
    table = spark.read.parquet(str(tmp_path / "rows"))
    before = dict(spark.conf.getAll)
    own = session_for(table, rows=10)
    assert dict(spark.conf.getAll) == before
    assert int(own.conf.get("spark.sql.shuffle.partitions")) == 250
    changed = {"spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"}
    kept = {k: v for k, v in before.items() if k not in changed and spark.conf.isModifiable(k)}
    assert {k: own.conf.get(k) for k in kept} == kept
