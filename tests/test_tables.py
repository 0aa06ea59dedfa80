from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    column,
    with_failing_column,
    local_path,
    plan_of,
    collect_sorted_rows,
    stop,
    collect_first_column,
)
from weirhouse.operators.frames import inline_table
from weirhouse.session import JOB_ERRORS
from weirhouse.sources import workspace
from weirhouse.sources.compaction import compact, get_partition_stats
from weirhouse.sources.tables import (
    CopyPreconditionError,
    WriteDisposition,
    MissingTable,
    Table,
    copy_table,
)
from weirhouse.sources.time_partitions import TimePartitioning
from weirhouse.sources.workspace import materialized, allocate_temp_folder
from weirhouse.sources.zones import Namespace, scratch_namespace

BY_YEAR = TimePartitioning("value", "year")
TIMES = [
    datetime(2016, 6, 1),
    datetime(2017, 12, 31, 23, 59, 59),
    datetime(2018, 1, 1),
    None,
]


def make_labelled_df(spark, *rows):
    return inline_table(spark, rows, "n int, part string")


def test_missing_table_raises_but_empty_table_is_readable(spark, table):
    with pytest.raises(MissingTable):
        table.read()
    table.replace(make_labelled_df(spark), "part")
    assert table.read().columns == ["n", "part"] and table.read().isEmpty()


@pytest.mark.parametrize("write", [Table.replace, Table.append])
def test_failed_write_preserves_table_and_leaves_no_orphan_files(spark, table, write):
    table.replace(column(spark, ["kept"]))
    with pytest.raises(JOB_ERRORS):
        write(table, with_failing_column(column(spark, ["lost"])))
    assert collect_first_column(table.read()) == ["kept"]
    assert table.unused_folders() == []


def test_replace_partitions_preserves_other_partitions(spark, namespace):
    table = namespace.table("parts")
    table.replace(
        make_labelled_df(spark, (1, "a"), (2, "b=c/d"), (3, None), (4, "it's")), "part"
    )
    files_before = set(table.read().inputFiles())
    table.replace_partitions(
        make_labelled_df(spark, (5, "a"), (6, "new")), "part", ["a", "b=c/d", None]
    )
    assert collect_sorted_rows(table.read()) == [(4, "it's"), (5, "a"), (6, "new")]
    assert collect_sorted_rows(namespace.read("parts")) == collect_sorted_rows(
        table.read()
    )
    assert len(files_before & set(table.read().inputFiles())) == 1


def test_append_matches_columns_by_name_and_rejects_type_changes(spark, table):
    table.append(make_labelled_df(spark, (1, "a")))
    table.append(inline_table(spark, [("b", True)], "part string, extra boolean"))
    with pytest.raises(ValueError, match="stored as int"):
        table.append(column(spark, ["one"], name="n"))
    assert collect_sorted_rows(table.read()) == [(1, "a", None), (None, "b", True)]


def test_compaction_preserves_rows_and_tags_and_skips_compact_partitions(spark, table):
    table.append(make_labelled_df(spark, (9, "compact")), "part")
    initial_files = set(table.read().inputFiles())
    for i in range(3):
        table.append(
            make_labelled_df(spark, (i, "a"), (7, None)), "part", {"last": str(i)}
        )
    compact(table)
    assert collect_sorted_rows(table.read()) == [
        (0, "a"),
        (1, "a"),
        (2, "a"),
        *[(7, None)] * 3,
        (9, "compact"),
    ]
    files = set(table.read().inputFiles())
    version = table.version()
    assert len(files) == 3 and initial_files < files and table.tags() == {"last": "2"}
    compact(table)
    assert table.version() == version


def test_compaction_meets_target_file_size_and_skips_compacted_files(spark, table):
    size_options = {"small_bytes": 50_000, "file_bytes": 200_000}
    table.append(spark.range(0, 100_000, 1, 40).select(F.xxhash64("id").alias("id")))
    compact(table, **size_options)
    [stats], compacted_files = get_partition_stats(table).values(), set(
        table.read().inputFiles()
    )
    assert stats.files == 5 and stats.largest <= 200_000
    table.append(spark.range(0, 30, 1, 30))
    compact(table, **size_options)
    assert (
        len(set(table.read().inputFiles()) - compacted_files) == 1
        and table.row_count() == 100_030
    )


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, table, monkeypatch
):
    for i in range(2):
        table.append(make_labelled_df(spark, (i, "a")), "part")
    monkeypatch.setattr(Table, "publish", stop)
    with pytest.raises(KeyboardInterrupt):
        compact(table)
    assert collect_sorted_rows(Table(table.path).read()) == [(0, "a"), (1, "a")]


@pytest.mark.parametrize(
    "parts",
    [
        ["01234", "00007", "55555"],
        ["1.50", "1e3", None],
        ["2018-01-01 00:00:00"],
        ["a+b 5%25 é"],
    ],
)
def test_catalog_read_preserves_string_partition_values(spark, namespace, parts):
    namespace.table("parts").replace(make_labelled_df(spark, *enumerate(parts)), "part")
    assert collect_sorted_rows(namespace.read("parts")) == list(enumerate(parts))
    assert collect_first_column(
        namespace.read("parts").filter(F.col("part") == parts[0])
    ) == [0]


def test_writer_deletes_only_its_own_superseded_folders(spark, table):
    table.replace(column(spark, ["earlier run"]))
    [old_folder] = table.version().folders
    unrelated_file = local_path(table.path) / "notes.txt"
    unrelated_file.write_text("not the table's")
    new_writer = Table(table.path)
    for text in "abc":
        snapshot_df = new_writer.read()
        new_writer.replace(column(spark, [text]))
    assert collect_first_column(snapshot_df) == [
        "b"
    ], "a query that began before the write can finish"
    unused = [Path(folder).name for folder in new_writer.unused_folders()]
    assert len(unused) == 2 and old_folder in unused and unrelated_file.exists()


def test_publish_rejects_stale_version(spark, table):
    stale_version = table.stage(column(spark, ["stale"]))
    Table(table.path).replace(column(spark, ["newer"]))
    with pytest.raises(FileExistsError):
        table.publish(stale_version)
    assert collect_first_column(table.read()) == ["newer"]


@pytest.mark.parametrize("completed", [True, False])
def test_restart_cleans_up_interrupted_attempt_and_uses_current_input(
    spark, table, completed
):
    [folder] = table.stage(column(spark, ["stopped"]), run_id="nightly").folders
    orphan_files = list((local_path(table.path) / folder).glob("*.parquet"))
    if not completed:
        orphan_files[0].write_bytes(b"cut off on purpose")
    restarted = Table(table.path)
    assert not restarted.exists()
    restarted.publish(restarted.stage(column(spark, ["restarted"]), run_id="nightly"))
    assert collect_first_column(restarted.read()) == ["restarted"]
    assert restarted.unused_folders() == [] and not any(map(Path.exists, orphan_files))


def test_copy_table_enforces_preconditions(spark, table):
    with pytest.raises(CopyPreconditionError):
        copy_table(column(spark, ["a"]), table, WriteDisposition.APPEND, create=False)
    copy_table(column(spark, []), table)
    copy_table(column(spark, ["a"]), table, WriteDisposition.IF_EMPTY, create=False)
    with pytest.raises(CopyPreconditionError):
        copy_table(column(spark, ["b"]), table, WriteDisposition.IF_EMPTY)
    copy_table(table.read(), table, WriteDisposition.APPEND)
    assert collect_first_column(table.read()) == ["a", "a"]


def test_replace_drops_stale_year_partitions_and_keeps_null_timestamps(
    spark, namespace
):
    BY_YEAR.replace(namespace.table("times"), column(spark, TIMES, "timestamp_ntz"))
    BY_YEAR.replace(namespace.table("times"), column(spark, TIMES[2:], "timestamp_ntz"))
    assert collect_sorted_rows(namespace.read("times")) == [
        (None, None),
        (TIMES[2], 2018),
    ]


@pytest.mark.parametrize("unit", ["year", "month", "day"])
def test_read_range_prunes_partitions(spark, table, unit):
    partitioning = TimePartitioning("value", "bucket", unit)
    partitioning.replace(table, column(spark, TIMES, "timestamp_ntz"))
    actual = partitioning.read_range(
        table.read(), datetime(2017, 1, 1), datetime(2018, 1, 1)
    )
    # Corrupt the out-of-range partitions so the read fails unless they are pruned.
    for path in local_path(table.path).rglob("*.parquet"):
        if "bucket=2017" not in str(path):
            path.write_bytes(b"x" * path.stat().st_size)
    assert collect_sorted_rows(actual) == [(TIMES[1],)]


def test_catalog_read_pushes_down_partition_filters(spark, namespace):
    BY_YEAR.replace(namespace.table("times"), column(spark, TIMES, "timestamp_ntz"))
    plan = plan_of(namespace.read("times").filter(F.col("year") == 2017))
    assert (
        "PartitionFilters: [" in plan and "= 2017)" in plan.split("PartitionFilters")[1]
    )


def test_namespace_is_restored_from_storage(spark, namespace):
    namespace.table("kept").replace(column(spark, ["a"]))
    Namespace(spark, "restored", namespace.path.uri)
    assert collect_first_column(spark.sql("SELECT * FROM restored.kept")) == ["a"]


@pytest.mark.parametrize("name", ["..", "a/b", "", "_versions"])
def test_zone_rejects_unsafe_table_names(zone, name):
    with pytest.raises(ValueError):
        zone.table(name)


def test_scratch_namespace_is_dropped_on_error(spark):
    with pytest.raises(ZeroDivisionError), scratch_namespace(spark) as scratch:
        scratch.table("loaded").replace(column(spark, ["a"]))
        raise ZeroDivisionError
    assert not spark.catalog.databaseExists(scratch.name) and not scratch.path.exists()


def test_materialized_uses_checkpoint_dir_and_cleans_up(spark):
    with materialized(column(spark, ["a"])) as materialized_df:
        [file] = materialized_df.inputFiles()
        assert spark.conf.get("spark.checkpoint.dir") in file
    assert not Path(file.removeprefix("file:")).exists()


def test_local_mode_does_not_require_checkpoint_dir():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert Path(
        workspace._get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
    ).is_dir()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        allocate_temp_folder(SimpleNamespace(conf={}, sparkContext=context), "rows")
