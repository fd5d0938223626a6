from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from feedwright import Store
from feedwright.execution import run_concurrently
from feedwright.filesystem import Folder, ManagedFolder
from feedwright.scratch import SnapshotManager, get_shared_folder
from feedwright.sinks.keyed import KeyedTable
from tests.samples import with_fresh_catalog, make_df, collect_sorted_tuples, values


def test_append_matches_columns_by_name(spark, warehouse):
    warehouse.append(make_df(spark, [("a", "b")], "x STRING, y STRING"), "d.t")
    warehouse.append(make_df(spark, [("d", "c")], "y STRING, x STRING"), "d.t")
    warehouse.append(make_df(spark, [("e",)], "x STRING"), "d.t")
    with pytest.raises(ValueError, match="no column z"):
        warehouse.append(make_df(spark, [("f",)], "z STRING"), "d.t")
    assert collect_sorted_tuples(warehouse.read("d.t")) == [
        ("a", "b"),
        ("c", "d"),
        ("e", None),
    ]


@pytest.mark.parametrize(
    "layout", ["parquet", "orc", "parquet CLUSTERED BY (n) INTO 2 BUCKETS"]
)
def test_append_to_externally_created_table(spark, warehouse, tmp_path, layout):
    warehouse.create("d.other", spark.range(0).schema)
    table_name = warehouse.sql_name("d.t")
    spark.sql(
        f"CREATE TABLE {table_name} (word STRING, n BIGINT) USING {layout} LOCATION '{tmp_path}/own'"
    )

    for count, schema in enumerate(["n BIGINT, word STRING", "n INT, word STRING"], 1):
        warehouse.append(make_df(spark, [(7, "x")], schema), "d.t")
        assert (
            collect_sorted_tuples(spark.table(table_name).where("n = 7"))
            == [("x", 7)] * count
        )


def test_shared_table_supports_concurrent_appends(spark, warehouse):
    warehouse.create("d.t", spark.range(0).schema)
    input_dfs = [
        spark.range(start, start + 10, numPartitions=3) for start in range(0, 120, 10)
    ]

    run_concurrently(
        spark, [partial(warehouse.append, df, "d.t", shared=True) for df in input_dfs]
    )

    assert values(warehouse.read("d.t"), "id") == list(range(120))


def test_table_name_resolution(spark, warehouse):
    warehouse.append(spark.range(1), "spark_catalog:d.t")
    warehouse.append(spark.range(1), "spark_catalog.d.t")
    assert warehouse.read("d.t").count() == 2
    edge_case_names = [
        "t",
        "d.",
        "a.b.c.d",
        "d./x",
        "D.t",
        "d.T",
        "my-data.t",
        "my_data.t",
        "project:d.t",
        "d." + "é" * 300,
    ]
    for i, name in enumerate(edge_case_names):
        warehouse.append(spark.range(i, i + 1, numPartitions=1), name)
    assert [values(warehouse.read(name), "id") for name in edge_case_names] == [
        [i] for i in range(len(edge_case_names))
    ]
    assert values(warehouse.read("test.t"), "id") == [0]


def test_table_keeps_storage_options_in_fresh_catalog_given_only_its_path(
    spark, warehouse, tmp_path
):
    warehouse.stores["d.t"] = Store(
        "json", {"compression": "gzip"}, str(tmp_path / "own")
    )
    warehouse.append(make_df(spark, [(1, None)], "n INT, word STRING"), "d.t")
    warehouse.stores["d.t"] = Store(path=str(tmp_path / "own"))
    fresh_warehouse = with_fresh_catalog(warehouse)
    fresh_warehouse.replace(fresh_warehouse.read("d.t"), "d.t")
    fresh_warehouse.append(
        make_df(spark, [(2, "")], "n INT, word STRING"), "d.t", shared=True
    )

    assert collect_sorted_tuples(fresh_warehouse.read("d.t")) == [(1, None), (2, "")]
    assert {
        "".join(file.suffixes[-2:]) for file in (tmp_path / "own").rglob("part-*")
    } == {".json.gz"}


def test_files_without_table_definition_are_registered_with_all_columns(
    spark, warehouse
):
    spark.range(1).selectExpr("id", "'kept' AS extra").write.parquet(
        f"{warehouse.location}/d/t/generation-000002"
    )
    warehouse.append(spark.range(1, 2), "d.t")
    assert collect_sorted_tuples(warehouse.read("d.t")) == [(0, "kept"), (1, None)]


def test_replace_from_same_table_adds_columns_without_breaking_existing_readers(
    spark, warehouse
):
    warehouse.append(spark.range(3), "d.t")
    original_df = warehouse.read("d.t")

    warehouse.replace(
        original_df.where("id > 0").selectExpr("id", "id * 10 AS tens"), "d.t"
    )

    assert collect_sorted_tuples(warehouse.read("d.t")) == [(1, 10), (2, 20)]
    assert values(original_df, "id") == [0, 1, 2]


def test_failed_replace_leaves_table_unchanged(spark, warehouse):
    warehouse.replace(spark.range(2), "d.t")
    with pytest.raises(PySparkException):
        warehouse.replace(
            spark.range(2).selectExpr("bigint(raise_error('boom')) AS id"), "d.t"
        )
    with pytest.raises(ValueError, match="another type"):
        warehouse.replace(spark.range(2).selectExpr("string(id) AS id"), "d.t")

    assert values(warehouse.read("d.t"), "id") == [0, 1]
    fresh_warehouse = with_fresh_catalog(warehouse)
    fresh_warehouse.append(spark.range(5, 6), "d.t")
    assert values(fresh_warehouse.read("d.t"), "id") == [0, 1, 5]


def test_partitioned_table_can_be_reregistered_but_not_replaced(spark, warehouse):
    df = spark.range(4).selectExpr("id % 2 AS half", "id")
    warehouse.append(df, "d.t", partition_by=["half"])
    fresh_warehouse = with_fresh_catalog(warehouse)
    fresh_warehouse.append(df.where("half = 1"), "d.t", partition_by=["half"])

    assert values(fresh_warehouse.read("d.t"), "id") == [0, 1, 1, 2, 3, 3]
    with pytest.raises(ValueError, match="unpartitioned"):
        fresh_warehouse.replace(df, "d.t")


def test_keyed_table_merges_idempotently_and_compacts(spark, warehouse):
    schema = "key STRING, version INT, amount INT"
    table = KeyedTable(
        warehouse,
        "d.t",
        schema,
        ["key"],
        ["version"],
        visible="amount > 0",
        compact_every=3,
    )
    table.create()
    batches = [
        [("a", 5, 1), ("b", 1, 1)],
        [("a", 4, 2), ("b", 2, 0)],
        [("c", 1, 3)],
        [("b", 1, 9), ("c", 1, 4)],
    ]

    for batch_id, rows in enumerate(batches):
        for _ in ("first try", "replay"):
            table.merge(make_df(spark, rows, schema), batch_id)

    assert collect_sorted_tuples(warehouse.read("d.t")) == [("a", 5, 1), ("c", 1, 4)]
    assert collect_sorted_tuples(table.state(3)) == [
        ("a", 5, 1),
        ("b", 2, 0),
        ("c", 1, 3),
    ]
    assert (table.written(3).count(), table.written(4).count()) == (3, 3 + 2 * 2)


def test_only_temporary_child_folder_is_removed(spark, tmp_path):
    (tmp_path / "kept").touch()
    with Folder(spark, str(tmp_path)).temporary_child("test") as child:
        spark.range(1).write.parquet(f"{child.path}/rows")
        assert len(list(tmp_path.iterdir())) == 2
    assert [entry.name for entry in tmp_path.iterdir()] == ["kept"]


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_supersede_retains_only_latest_snapshot(spark):
    scratch_folder = Folder(spark, get_shared_folder(spark))
    initial_count = len(scratch_folder.names())
    snapshots = SnapshotManager()
    df = spark.range(1)
    for _ in range(3):
        df = snapshots.supersede(df.selectExpr("id + 1 AS id"))
    assert values(df, "id") == [3] and len(scratch_folder.names()) == initial_count + 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session({}))
