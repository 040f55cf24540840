"""Stored tables: replace, append, per-collection replace and per-batch logs."""

from __future__ import annotations

from pagelake.sinks.tables import BatchLog, Collections, StoredTable


def test_replace_then_append_keeps_duplicates(spark, out_dir):
    table = StoredTable(spark, out_dir + "/vacancies")
    table.replace(spark.createDataFrame([(1,), (1,), (2,)], "id long"))
    new = spark.createDataFrame([(2,), (3,), (3,)], "id long")
    stored = table.read().select("id")
    added = new.join(stored, "id", "left_anti").dropDuplicates(["id"])
    table.append(added)
    assert sorted(r.id for r in table.read().collect()) == [1, 1, 2, 3]


def test_empty_replace_empties_the_table(spark, out_dir):
    table = StoredTable(spark, out_dir + "/t")
    table.replace(spark.createDataFrame([(1,)], "id long"))
    table.replace(spark.createDataFrame([], "id long"))
    assert table.read().count() == 0
    assert table.read().schema.simpleString() == "struct<id:bigint>"


def test_collections_replace_named_ones_only(spark, out_dir):
    shelf = Collections(spark, out_dir + "/products", "search")
    shelf.replace(spark.createDataFrame([("a", 1), ("b", 2)], "search string, v int"), ["a", "b"])
    shelf.replace(spark.createDataFrame([("a", 3)], "search string, v int"), ["a", "c"])
    shelf.replace(spark.createDataFrame([], "search string, v int"), ["b"])
    assert sorted((r.search, r.v) for r in shelf.read().collect()) == [("a", 3)]


def test_batch_log_writes_each_batch_once(spark, out_dir):
    log = BatchLog(spark, out_dir + "/log")
    df = spark.createDataFrame([(1,), (2,)], "id long")
    assert log.write(0, df)
    assert not log.write(0, df)
    assert log.write(1, df.limit(1))
    assert sorted(r.id for r in log.read().collect()) == [1, 1, 2]


def test_linked_base_is_read_not_copied(spark, out_dir):
    base = out_dir + "/base"
    spark.createDataFrame([(1, "a"), (1, "a")], "id long, v string").write.parquet(base)
    table = StoredTable(spark, out_dir + "/store")
    schema = spark.createDataFrame([], "id long, v string, load_id string").schema
    version = table.link(base, schema)
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a", None), (1, "a", None)]
    table.append(spark.createDataFrame([(2, "b", "x")], "id long, v string, load_id string"))
    assert sorted(r.id for r in table.read().collect()) == [1, 1, 2]
    assert table.current() == version
    table.replace(spark.createDataFrame([(3, "c", "y")], "id long, v string, load_id string"))
    assert [r.id for r in table.read().collect()] == [3]


def test_release_removes_only_this_sessions_tables(spark, out_dir):
    import os

    from pagelake.plans import shared

    keep = out_dir + "/keep"
    spark.range(3).write.parquet(keep)
    table = shared.materialize(spark.range(5), "probe")
    assert table.count() == 5
    assert shared.release(spark) >= 1
    assert os.path.isdir(keep)
    assert shared.release(spark) == 0
