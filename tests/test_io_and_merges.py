"""Sources and sinks, CSV round trips, merges and the restartable refresh."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from parcelcast.operators.upsert import merge_latest, read_merged
from parcelcast.sources.csv import read_csv, write_csv
from parcelcast.sources.specs import read_sources, write_sinks

UTC = dt.timezone.utc

# Delivery rows made up for this test, with awkward text: tabs, quotes, commas,
# accents, outer spaces, an empty string and a null.
TEXT_ROWS = [
    (1, "0012345678", "  Côte Verte\t", 'said "hi", then left', dt.datetime(2024, 1, 2, 3, 4, 5, 123456, UTC)),
    (2, "0000000001", "Millbrook", "", dt.datetime(2023, 12, 31, 23, 59, 59, 1, UTC)),
    (3, "5009595174", None, None, dt.datetime(2015, 1, 1, 0, 0, 0, 0, UTC)),
]
TEXT_SCHEMA = "sale_id bigint, pid string, neighborhood string, remarks string, ingested_at timestamp"


def test_csv_round_trip_is_exact_with_declared_schema(spark, scratch_dir):
    df = spark.createDataFrame(TEXT_ROWS, TEXT_SCHEMA)
    path = os.path.join(scratch_dir, "csv")
    write_csv(df.repartition(2), path)
    back = read_csv(spark, path, schema=df.schema, required=["sale_id", "remarks"])
    assert sorted(back.collect()) == sorted(df.collect())
    inferred = read_csv(spark, path)
    assert dict(inferred.dtypes)["pid"] in ("bigint", "int", "double")
    with pytest.raises(ValueError, match="sale_price"):
        read_csv(spark, path, schema=df.schema, required=["sale_price"])


def test_sinks_honour_modes_and_environments(spark, scratch_dir):
    t = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    counts = {}
    for mode in ("overwrite", "append", "ignore", "error"):
        root = os.path.join(scratch_dir, mode)
        spec = [{"name": "t", "path": "out", "format": "csv", "mode": mode,
                 "options": {"header": "true"}}]
        write_sinks({"t": t}, root, "dev", spec)
        if mode == "error":
            with pytest.raises(Exception):
                write_sinks({"t": t}, root, "dev", spec)
        else:
            write_sinks({"t": t}, root, "dev", spec)
        back = read_sources(spark, root, "dev", [{"name": "t", "path": "out/t", "format": "csv",
                                                  "options": {"header": True}}])["t"]
        counts[mode] = back.count()
        assert back.columns == ["k", "v"]
        assert not os.path.exists(os.path.join(root, "prod"))
    assert counts == {"overwrite": 2, "append": 4, "ignore": 2, "error": 2}
    with pytest.raises(ValueError, match="not among"):
        write_sinks({"t": t}, scratch_dir, "dev", [{"name": "missing", "path": "x"}])


def _batch(spark, rows):
    return spark.createDataFrame(rows, "k bigint, t int, price int, ok boolean")


def _merged(spark, path):
    return sorted((r["k"], r["t"], r["price"]) for r in read_merged(spark, path, "k", "t").collect())


def test_merge_keeps_latest_whatever_the_order_and_is_idempotent(spark, scratch_dir):
    a = [(1, 1, 100, True), (2, 1, 200, True), (3, 5, 300, True)]
    b = [(1, 2, 110, True), (2, 0, 999, True), (4, 1, 400, True), (4, 1, 400, True)]
    for name, order in (("ab", (a, b)), ("ba", (b, a)), ("again", (a, b, a, b, b))):
        target = os.path.join(scratch_dir, name)
        for rows in order:
            merge_latest(target, _batch(spark, rows), "k", "t")
        assert _merged(spark, target) == [(1, 2, 110), (2, 1, 200), (3, 5, 300), (4, 1, 400)]


def test_merge_drops_winners_that_fail_the_filter(spark, scratch_dir):
    target = os.path.join(scratch_dir, "t")
    merge = lambda *rows: merge_latest(target, _batch(spark, rows), "k", "t", keep=F.col("ok"))
    with pytest.raises(FileNotFoundError):
        read_merged(spark, target, "k", "t")
    merge((1, 1, 10, True), (2, 1, 20, True))
    merge((1, 2, 11, False), (3, 1, 30, False))
    assert _merged(spark, target) == [(2, 1, 20)]
    # An older, complete version arriving late must not bring key 1 back.
    merge((1, 1, 10, True))
    assert _merged(spark, target) == [(2, 1, 20)]
    merge((1, 1, 10, True), (3, 2, 31, True))
    assert _merged(spark, target) == [(2, 1, 20), (3, 2, 31)]


def test_small_merge_writes_little_and_a_stopped_one_changes_nothing(spark, scratch_dir):
    target = os.path.join(scratch_dir, "t")
    stored = lambda: sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(target) for f in files)
    merge_latest(target, spark.range(200_000).selectExpr("id k", "1 t", "int(rand(1) * 1e9) price"), "k", "t")
    before = stored()
    merge_latest(target, spark.range(50).selectExpr("id * 4000 k", "2 t", "7 price"), "k", "t")
    assert stored() - before < before / 50
    stopping = spark.range(50).selectExpr("id k", "3 t", "if(id = 49, raise_error('stop'), 8) price")
    with pytest.raises(Exception, match="stop"):
        merge_latest(target, stopping, "k", "t")
    rows = read_merged(spark, target, "k", "t")
    assert rows.count() == 200_000 and rows.where("t = 2 and price = 7").count() == 50


def test_tables_are_spread_only_when_the_session_asks(spark, scratch_dir):
    from parcelcast.plans.catalog import READ_TASKS, read_parquet

    path = os.path.join(scratch_dir, "one_file")
    spark.range(1000).coalesce(1).write.parquet(path)
    assert read_parquet(spark, path).rdd.getNumPartitions() == 1
    spark.conf.set(READ_TASKS, "5")
    try:
        df = read_parquet(spark, path)
        assert df.rdd.getNumPartitions() == 5
        assert df.agg(F.sum("id")).collect()[0][0] == 999 * 1000 // 2
    finally:
        spark.conf.unset(READ_TASKS)


def test_a_stopped_write_keeps_the_old_table_and_any_reader_opens_it(spark, scratch_dir):
    from parcelcast.sources.stored import read_stored, replace_table

    path = os.path.join(scratch_dir, "table")
    with pytest.raises(FileNotFoundError):
        read_stored(spark, path)
    replace_table(spark.range(100), path)
    stopping = F.when(F.col("id") > 40, F.raise_error("stop").cast("long")).otherwise(F.col("id")).alias("id")
    with pytest.raises(Exception, match="stop"):
        replace_table(spark.range(50, numPartitions=4).select(stopping), path)
    assert spark.read.parquet(path).count() == 100
    replace_table(spark.read.parquet(path).where("id < 7"), path)
    assert spark.read.parquet(path).count() == 7
    assert os.listdir(scratch_dir) == ["table"]


def test_csv_columns_are_taken_by_name(spark, scratch_dir):
    from parcelcast.sources.csv import read_csv

    for name, lines in {"one.csv": 'b,a\n1,"x\ny"\n', "two.csv": "a,b\nz,2\n", "three.csv": "a\nonly\n"}.items():
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8") as out:
            out.write(lines)
    rows = {(r["a"], r["b"]) for r in read_csv(spark, scratch_dir, "a string, b int", options={"multiLine": "true"}).collect()}
    assert rows == {("x\ny", 1), ("z", 2), ("only", None)}
    with pytest.raises(ValueError, match="b"):
        read_csv(spark, scratch_dir, "a string, b int", required=["b"])


def test_a_large_csv_file_is_read_by_many_tasks(spark, scratch_dir):
    write_csv(spark.range(50_000).selectExpr("id k", "concat('text, ', id) v").coalesce(1), scratch_dir)
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "100000")
    try:
        df = read_csv(spark, scratch_dir, "v string, k bigint")
        assert df.rdd.getNumPartitions() > 5 and df.columns == ["v", "k"]
        assert df.where("v = concat('text, ', k)").count() == df.count() == 50_000
    finally:
        spark.conf.set(setting, before)


def test_merged_table_reads_wanted_columns_only(spark, scratch_dir):
    target = os.path.join(scratch_dir, "t")
    for rows in ([(1, 1, 10, True), (2, 1, 20, True)], [(1, 2, 11, True), (2, 2, 21, False)]):
        merge_latest(target, _batch(spark, rows), "k", "t", keep=F.col("ok"))
    found = read_merged(spark, target, "k", "t", ["price"])
    assert [tuple(r) for r in found.collect()] == [(11,)]
    assert "ok:boolean" not in found._jdf.queryExecution().executedPlan().toString()
