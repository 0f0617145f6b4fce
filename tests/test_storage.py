import csv
from datetime import datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from lastro.schemas import MissingInputError
from lastro.session import settings, create_small_dataframe
from lastro.storage.csv_export import export_csv, read_export
from lastro.storage.store import Change, Store
from lastro.storage.workspace import (
    resolve_output_folder,
    scratch_table,
    get_shared_folder,
)
from tests.support import rows_of


def ids(snapshot, table):
    return [row[0] for row in rows_of(snapshot.table(table))]


def test_commit_replaces_appends_and_preserves_other_tables(spark, tmp_path):
    Store(spark, tmp_path).commit(
        Change(
            {"state": spark.range(2), "fixed": spark.range(1)}, {"log": spark.range(1)}
        )
    )
    Store(spark, tmp_path).commit(
        Change({"state": spark.range(5, 6)}, {"log": spark.range(7, 8)}), batch=3
    )
    snapshot = Store(spark, tmp_path).current
    assert (ids(snapshot, "state"), ids(snapshot, "log"), ids(snapshot, "fixed")) == (
        [5],
        [0, 7],
        [0],
    )
    assert (snapshot.version, snapshot.notes) == (2, {"batch": 3})
    with pytest.raises(MissingInputError, match="table a, table b"):
        snapshot.tables("a", "state", "b")


def test_failed_commit_leaves_tables_unchanged(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.commit(Change({"a": spark.range(1), "b": spark.range(1)}))
    failing_df = spark.range(1).selectExpr(
        "IF(id = 0, raise_error('stopped'), id) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        store.commit(Change({"a": spark.range(5), "b": failing_df}))
    assert ids(Store(spark, tmp_path).current, "a") == [0]
    assert ids(Store(spark, tmp_path).commit(Change({"a": spark.range(2)})), "a") == [
        0,
        1,
    ]


def test_concurrent_commit_is_rejected(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.commit(Change({"a": spark.range(1)}))
    with pytest.raises(FileExistsError):
        second_writer.commit(Change({"a": spark.range(2)}))
    assert ids(Store(spark, tmp_path).current, "a") == [0]


def test_store_removes_only_superseded_versions_from_current_run(spark, tmp_path):
    Store(spark, tmp_path).commit(Change({"a": spark.range(1)}))
    store = Store(spark, tmp_path)
    for _ in range(3):
        store.commit(Change({"a": spark.range(1)}))
    assert sorted(path.name[:2] for path in (tmp_path / "a").iterdir()) == [
        "v1",
        "v3",
        "v4",
    ]


def test_compaction_merges_folders_without_rewriting_other_partitions(spark, tmp_path):
    store = Store(spark, tmp_path)
    odd_partition = store.commit(
        Change(append={"log": spark.range(2)}, partition_by={"log": "id % 2"})
    ).table("log", [1])
    for even_id in range(2, 20, 2):
        store.commit(
            Change(
                append={
                    "log": spark.range(even_id, even_id + 1),
                    "plain": spark.range(even_id, even_id + 1),
                }
            )
        )
    snapshot = Store(spark, tmp_path).current
    assert (ids(snapshot, "log"), ids(snapshot, "plain")) == (
        [0, 1, *range(2, 20, 2)],
        [*range(2, 20, 2)],
    )
    assert (len(snapshot.folders["log"]), len(snapshot.folders["plain"])) == (4, 2)
    assert (
        snapshot.table("log", [1]).inputFiles() == odd_partition.inputFiles()
        and snapshot.table("log", [7]).isEmpty()
    )
    assert (
        ids(store.commit(Change(clear={"log": [0]}, drop=["plain"])), "log") == [1]
        and "plain" not in store.current
    )


def test_default_output_and_scratch_tables_use_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(resolve_output_folder(spark, None, "job")).parent == checkpoint_dir
    assert resolve_output_folder(spark, None, "job") != resolve_output_folder(
        spark, None, "job"
    )
    with scratch_table(spark.range(3).withColumn("part", lit("x")), "part") as df:
        assert df.count() == 3 and list(checkpoint_dir.glob("scratch-*"))
    assert not list(checkpoint_dir.glob("scratch-*"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_csv_export_round_trips_all_values(spark, tmp_path, cluster_like):
    texts = [
        "NA",
        "NaT",
        " a ",
        "a,b",
        '"',
        '""',
        "\\",
        'a\\"b',
        "a\nb",
        "a\r\nb",
        "a\r",
        "#x",
        "ação 🙂",
        "x" * 30_000,
    ]
    rows = [
        {
            "text": text,
            "number": 11_579_143.34 / (index + 1),
            "code": 2**62 + index,
            "instant": datetime(2024, 1, 31, 23, 30, 0, index, timezone.utc),
            "clock": str(datetime(2017, 10, 15, 0, 30, 0, index)),
            "day": datetime(1900, 1, index + 1).date(),
        }
        for index, text in enumerate(texts)
    ]
    df = create_small_dataframe(spark, [*rows, {}]).withColumn(
        "clock", col("clock").cast("timestamp_ntz")
    )
    export_csv(df, "notas", tmp_path)
    path = export_csv(df, "notas", tmp_path)
    assert path == f"{tmp_path}/notas_tratado"
    assert rows_of(read_export(spark, path, df.schema)) == rows_of(df)

    records = []
    for part_file in Path(path).glob("*.csv"):
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file)
    assert sorted(record["text"] for record in records) == sorted(["", *texts])
    assert dict.fromkeys(rows[0], "") in records
    assert "2024-01-31 23:30:00.000001+00:00" in [
        record["instant"] for record in records
    ]


@pytest.mark.parametrize(
    ("lines", "most_files"),
    [
        ("10", 20),
        ("IF(id BETWEEN 5000 AND 6000, 100, 1)", 60),
        ("IF(id = 7, 10000, 10)", 20),
    ],
    ids=["even", "a stretch of long texts", "one long text"],
)
def test_export_splits_large_partition_for_parallel_reads(
    spark, tmp_path, lines, most_files
):
    max_bytes = 250_000
    df = spark.range(0, 20_000, 1, 1).selectExpr(
        "id", f"repeat('ação\\n', {lines}) AS `the.text`"
    )
    with settings(
        spark,
        {
            "spark.lastro.export.fileBytes": max_bytes,
            "spark.sql.files.maxPartitionBytes": max_bytes,
        },
    ):
        path = export_csv(df, "notas", tmp_path)
        sizes = [part_file.stat().st_size for part_file in Path(path).glob("*.csv")]
        assert max(sizes) <= max_bytes and len(sizes) <= most_files
        exported = read_export(spark, path, df.schema)
        assert exported.rdd.getNumPartitions() >= sum(sizes) / max_bytes > 3
        assert rows_of(exported) == rows_of(df)


@pytest.mark.parametrize(
    "own_file",
    ["notas_tratado/minhas notas.csv", "notas_tratado/2023/a.txt", "notas_tratado"],
)
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, own_file):
    (tmp_path / own_file).parent.mkdir(parents=True, exist_ok=True)
    (tmp_path / own_file).write_text("mine")
    with pytest.raises(FileExistsError, match="no part of an export"):
        export_csv(spark.range(3), "notas", tmp_path)
    assert (tmp_path / own_file).read_text() == "mine"


def test_interrupted_export_can_be_retried(spark, tmp_path):
    (tmp_path / "notas_tratado/_temporary/0").mkdir(parents=True)
    df = spark.range(3)
    assert read_export(spark, export_csv(df, "notas", tmp_path), df.schema).count() == 3
