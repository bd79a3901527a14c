import pytest
from pyspark.errors import PySparkException

from scenelake.jobs.reset import CONFIRMATION_PHRASE, ResetNotConfirmed, reset_tables
from scenelake.session import get_checkpoint_dir, new_scratch_path
from scenelake.sources.control_files import ControlFileStore
from scenelake.sources.files import FileStore
from scenelake.sources.lake import INGESTION_LOG, SCENE_CATALOG, Lake
from scenelake.sources.listing import list_files
from tests.compare import assert_rows, physical_plan
from tests.rows import make_df, make_log_row, table


def make_key_value_df(spark, *rows):
    return make_df(
        spark,
        "key string, value int",
        ({"key": key, "value": value} for key, value in rows),
    )


def test_missing_standard_table_reads_as_empty(lake):
    log_df = lake.read(INGESTION_LOG)
    assert (
        log_df.isEmpty()
        and len(log_df.columns) == 12
        and not lake.exists(INGESTION_LOG)
    )


def test_append_evolves_schema_without_rewriting_existing_files(spark, lake, tmp_path):
    lake.append("numbers", make_key_value_df(spark, ("a", 1)), ["key"])
    existing_files = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    lake.append(
        "numbers",
        make_key_value_df(spark, (None, 2)).selectExpr("'x' AS extra", "value", "key"),
        ["key"],
    )
    lake.append("numbers", make_key_value_df(spark, ("c", 3)), ["key"])

    stored_df = lake.read("numbers").select("key", "value", "extra")
    assert_rows(stored_df, [("a", 1, None), (None, 2, "x"), ("c", 3, None)])
    assert all(path.read_bytes() == content for path, content in existing_files.items())


def test_reset_requires_exact_confirmation_and_preserves_archives(spark, lake):
    lake.append(INGESTION_LOG, table(spark, INGESTION_LOG, [make_log_row("a")]))
    lake.archives.write_bytes("a.zip", b"kept")
    for confirmation in ("", "yes", CONFIRMATION_PHRASE.lower()):
        with pytest.raises(ResetNotConfirmed):
            reset_tables(lake, confirmation)
    assert lake.read(INGESTION_LOG).count() == 1

    assert (
        reset_tables(lake, CONFIRMATION_PHRASE)
        == reset_tables(lake, CONFIRMATION_PHRASE)
        == [INGESTION_LOG]
    )
    assert lake.read(INGESTION_LOG).isEmpty() and not lake.exists(SCENE_CATALOG)
    assert lake.archives.exists("a.zip")


def test_attached_table_is_read_only(spark, lake):
    lake.attach(SCENE_CATALOG, make_key_value_df(spark, ("a", 1)))
    assert_rows(lake.read(SCENE_CATALOG), [("a", 1)])
    with pytest.raises(PermissionError):
        reset_tables(lake, CONFIRMATION_PHRASE)


def test_rejects_sql_injection_in_table_name(lake):
    with pytest.raises(ValueError):
        lake.truncate("log; DROP TABLE other")


def test_previous_versions_remain_readable_after_upserts(spark, lake):
    dataset = lake.dataset("numbers", key=["key"], partition_by=["value"])
    initial_rows = [("a", 1), ("a", 2), ("b", 2), (None, 4)]
    dataset.upsert(make_key_value_df(spark, *initial_rows).coalesce(1))
    dataset.upsert(make_key_value_df(spark, ("a", 5), (None, 6)))
    dataset.upsert(make_key_value_df(spark), keys=make_key_value_df(spark, ("b", 0)))
    dataset.append(make_key_value_df(spark, ("a", 7)))

    assert_rows(dataset.read(1), initial_rows)
    assert_rows(dataset.read(2), [("a", 5), ("b", 2), (None, 6)])
    assert_rows(dataset.read(), [("a", 5), ("a", 7), (None, 6)])
    assert_rows(dataset.read_change(), [("a", 7)])


def test_repeated_upserts_preserve_other_partitions_and_reads_need_no_join(spark, lake):
    dataset = lake.dataset("numbers", key=["value"], partition_by=["key"])
    hot_partition = "50% [busy]/é+"
    initial_rows = [("quiet", 1), (hot_partition, 2), (hot_partition, 3)]
    dataset.upsert(make_key_value_df(spark, *initial_rows).coalesce(1))
    (unchanged_file,) = [
        path for path in dataset.read().inputFiles() if "quiet" in path
    ]
    for _ in range(40):
        dataset.upsert(make_key_value_df(spark, (hot_partition, 2)))

    latest_df = dataset.read()
    assert_rows(latest_df, initial_rows)
    assert_rows(dataset.read(1), initial_rows)
    assert (
        unchanged_file in latest_df.inputFiles()
        and len(latest_df.inputFiles()) == 3
        and "Join" not in physical_plan(latest_df)
    )


def test_root_without_scheme_resolves_against_default_filesystem(spark, tmp_path):
    assert (
        Lake(spark, "unused", str(tmp_path)).archives.root
        == f"file:{tmp_path}/archives"
    )
    hadoop_conf = spark._jsc.hadoopConfiguration()
    original_fs = hadoop_conf.get("fs.defaultFS")
    hadoop_conf.set("fs.viewfs.mounttable.cluster.link./lake", tmp_path.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://cluster")
    try:
        assert (
            Lake(spark, "unused", "/lake").archives.root
            == "viewfs://cluster/lake/archives"
        )
    finally:
        hadoop_conf.set("fs.defaultFS", original_fs)


def test_lists_files_recursively_on_executors(spark, lake):
    assert list_files(spark, lake.archives).isEmpty()
    paths = ["top.zip", "a/b c+é.zip", "a/b/c/d/e.zip"]
    for path in [*paths, "a/.hidden.part"]:
        lake.archives.write_bytes(path, b"123")
    files_df = list_files(spark, lake.archives)
    assert_rows(files_df.drop("modified_at"), [(path, 3) for path in paths])
    assert files_df.inputFiles() == []


def test_failed_write_does_not_commit_version(spark, lake):
    dataset = lake.dataset("numbers")
    dataset.replace(spark.range(2))
    with pytest.raises(PySparkException):
        dataset.replace(spark.range(0, 8, 1, 4).selectExpr("8 DIV (7 - id) AS id"))
    assert dataset.version == 1
    assert_rows(dataset.read(), [(0,), (1,)])


def test_same_version_cannot_be_committed_twice(spark, tmp_path):
    version_store = ControlFileStore(spark, str(tmp_path / "versions"))
    version_store.add("1.json", b"first")
    with pytest.raises(FileExistsError):
        version_store.add("1.json", b"second")
    assert (version_store.names(), version_store.read("1.json")) == (
        ["1.json"],
        b"first",
    )


def test_failed_file_write_preserves_original_and_removes_temp_file(tmp_path):
    store = FileStore(f"file:{tmp_path}")
    store.write_bytes("a/b.txt", b"old")
    with pytest.raises(ZeroDivisionError), store.create("a/b.txt") as sink:
        sink.write(b"half")
        raise ZeroDivisionError
    assert [path.read_bytes() for path in (tmp_path / "a").iterdir()] == [b"old"]
    with pytest.raises(ValueError):
        store.write_bytes("a/../../outside.txt", b"")


def test_scratch_paths_use_configured_checkpoint_dir(spark):
    configured_dir = spark.conf.get("spark.checkpoint.dir", None) or ""
    assert configured_dir in get_checkpoint_dir(spark)
    assert new_scratch_path(spark, "a").startswith(get_checkpoint_dir(spark))
    assert new_scratch_path(spark, "a") != new_scratch_path(spark, "a")
