"""Per-batch sinks: a replayed batch replaces itself; the upsert view keeps the newest row."""

from __future__ import annotations

from pyspark.sql import types as T

from vitrine.streaming.common import fold_batches, latest_rows, read_batches, write_batch

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def test_replayed_batch_is_not_doubled(spark, scratch_dir):
    path = f"{scratch_dir}/log"
    first = spark.createDataFrame([("a", 1), ("b", 1)], SCHEMA)
    write_batch(first, path, 0)
    second = spark.createDataFrame([("a", 2)], SCHEMA)
    write_batch(second, path, 1)
    write_batch(second, path, 1)  # the same batch again, as after a restart
    rows = read_batches(spark, path, SCHEMA)
    assert rows.count() == 3
    assert sorted(tuple(r) for r in latest_rows(rows, ["k"]).collect()) == [("a", 2), ("b", 1)]


def test_table_takes_in_later_batches_once(spark, scratch_dir):
    path = f"{scratch_dir}/log"

    def table():
        return {tuple(r) for r in fold_batches(spark, path, SCHEMA, ["k"]).collect()}

    assert table() == set()
    write_batch(spark.createDataFrame([("a", 1), ("b", 1)], SCHEMA), path, 0)
    write_batch(spark.createDataFrame([("a", 2), (None, 3)], SCHEMA), path, 1)
    assert table() == table() == {("a", 2), ("b", 1), (None, 3)}
    write_batch(spark.createDataFrame([("b", 4)], SCHEMA), path, 2)
    assert table() == {("a", 2), ("b", 4), (None, 3)}
