"""Tests that stored tables stay consistent across reruns and failed writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support.made_up import day
from tillcast.sources.keyed_table import BucketSpec, KeyedTable
from tillcast.sources.model_store import ModelStore
from tillcast.sources.sinks import DayPartitionedTable
from tillcast.sources.tables import Tables, load_settings
from tillcast.sources.workspace import get_shared_folder, staged

SCHEMA = "id bigint, value bigint"


def content(table: KeyedTable, before: int | None = None) -> list[tuple]:
    return sorted(map(tuple, table.read(before).collect()))


def inject_write_failure(df):
    return df.withColumn("value", F.raise_error("the write fails").cast("bigint"))


@pytest.mark.parametrize("rewrite_share, kinds", [(0, "wccwcc"), (1000, "wccmcm")])
@pytest.mark.parametrize("division", [None, BucketSpec("id")])
def test_upserts_and_deletes_are_preserved_across_compactions(
    spark, output, rewrite_share, kinds, division
):
    table = KeyedTable(spark, output, SCHEMA, ["id"], 2, rewrite_share, division)
    batches = [
        {1: 1, 2: 2, 9: None},
        {2: None, 3: 3},
        {2: 20, 3: None},
        {1: None},
        {4: 4},
        {},
    ]
    expected, snapshots = {}, []
    for changes in batches:
        snapshots.append(sorted(expected.items()))
        table.commit(
            spark.createDataFrame(changes.items(), SCHEMA), removed=F.isnull("value")
        )
        expected = {
            key: value for key, value in {**expected, **changes}.items() if value
        }
        assert content(table) == sorted(expected.items())
    assert [
        content(table, before=version) for version in range(len(batches))
    ] == snapshots
    assert (
        "".join(version.kind[0] for version in sorted(table.versions.newest_first()))
        == kinds
    )


def test_commit_is_atomic_and_idempotent(spark, output):
    table = KeyedTable(spark, output, SCHEMA, ["id"])
    table.commit(spark.createDataFrame([(1, 1)], SCHEMA))
    with pytest.raises(Exception, match="the write fails"):
        table.commit(inject_write_failure(table.read()))
    assert content(table) == [(1, 1)]
    for _ in range(2):
        table.commit(
            table.read(before=1).withColumn("value", F.col("value") + 1), number=1
        )
    assert content(table) == [(1, 2)]


def test_bucketed_table_keeps_initial_bucket_count(spark, output):
    df = spark.range(100).withColumn("value", F.col("id"))
    KeyedTable(spark, output, SCHEMA, ["id"], division=BucketSpec("id")).commit(df)
    reopened_table = KeyedTable(
        spark, output, SCHEMA, ["id"], division=BucketSpec("id", 10**12)
    )
    ids_in_bucket = {
        row.id for row in reopened_table.read(near=df.filter("id = 7")).collect()
    }
    assert 7 in ids_in_bucket and len(ids_in_bucket) < 30


def test_replace_atomically_overwrites_only_target_partitions(spark, output):
    def make_df(*pairs):
        return spark.createDataFrame(
            [(day(offset), n) for offset, n in pairs], "as_of date, value bigint"
        )

    def read_values():
        return sorted(row.value for row in spark.read.parquet(output).collect())

    table = DayPartitionedTable(spark, output)
    table.replace(make_df((0, 1), (0, 2), (1, 3), (2, 4)))
    assert table.replace(make_df((0, 5)), [day(0)]).count() == 1
    assert read_values() == [3, 4, 5]
    with pytest.raises(Exception, match="the write fails"):
        table.replace(inject_write_failure(make_df((0, 6))), [day(0)])
    assert read_values() == [3, 4, 5]
    table.replace(make_df((2, 7)), [day(1), day(2)])
    assert read_values() == [5, 7]


def test_model_store_round_trips_each_version_exactly(spark, empty_dir, output):
    source = Tables(spark, empty_dir)
    store = ModelStore(spark, output)
    table_names = ["tree_nodes", "segment_scalers", "segment_networks"]
    with pytest.raises(FileNotFoundError):
        store.load()
    assert store.save(*map(source.read, table_names)) == 0
    assert store.save(trees=source.read("tree_nodes").filter("tree = 2")) == 1
    assert store.load().read("tree_nodes").count() == 1
    for name in table_names:
        assert sorted(store.load(0).read(name).collect()) == sorted(
            source.read(name).collect()
        )


@pytest.mark.parametrize(
    "table, damage",
    [
        ("scalers", lambda df: df.filter("segment != '3'")),
        ("networks", lambda df: df.filter("segment != '3'")),
        ("scalers", lambda df: df.withColumn("x_scale", F.slice("x_scale", 1, 60))),
        ("scalers", lambda df: df.withColumn("y_scale", F.lit(0.0))),
        (
            "scalers",
            lambda df: df.withColumn("x_scale", F.array_repeat(F.lit(0.0), 61)),
        ),
        ("networks", lambda df: df.withColumn("out_w", F.array_append("out_w", 1.0))),
        ("networks", lambda df: df.withColumn("layers", F.reverse("layers"))),
    ],
)
def test_invalid_model_version_is_not_committed(
    spark, empty_dir, output, table, damage
):
    source = Tables(spark, empty_dir)
    store = ModelStore(spark, output)
    models = {name: source.read(f"segment_{name}") for name in ("scalers", "networks")}
    with pytest.raises(ValueError, match="mismatched sizes|without both|not positive"):
        store.save(**{**models, table: damage(models[table])})
    assert list(Path(output).iterdir())
    assert store.is_empty()


def test_load_settings_rejects_oversized_table(spark):
    assert len(load_settings(spark.range(5), "numbers", max_rows=5)) == 5
    with pytest.raises(ValueError, match="more than 5 rows"):
        load_settings(spark.range(6), "numbers", max_rows=5)


def test_shared_folder_uses_session_checkpoint_dir(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")


def test_staged_table_cleans_up_only_its_own_files(spark):
    def list_staged_tables():
        return set(Path(get_shared_folder(spark)).glob("tillcast-*"))

    before = list_staged_tables()
    with staged(spark, spark.range(3)) as staged_df:
        assert staged_df.count() == 3 and len(list_staged_tables() - before) == 1
    assert list_staged_tables() == before


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
