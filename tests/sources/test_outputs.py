"""Tests for output consistency across crashes, reruns and batch replays."""

from types import SimpleNamespace

import pytest

from tablecraft.files import Location
from tablecraft.scratch import checkpoint, make_scratch_path, get_shared_folder
from tablecraft.sources.incremental import CounterTable, IncrementalTable, KeyedTable
from tablecraft.sources.outputs import OutputFolder
from tests.support import Stopped, assert_same_rows, settings


def test_crash_preserves_previous_output_and_rerun_replaces_it(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        folder.read("numbers")
    with folder.commit() as run:
        run.write("numbers", spark.range(1))

    with pytest.raises(Stopped), folder.commit() as run:
        run.write("numbers", spark.range(2))
        assert folder.read("numbers").count() == 1
        raise Stopped
    assert folder.read("numbers").count() == 1

    with folder.commit() as run:
        run.write("numbers", spark.range(3))
    assert folder.read("numbers").count() == 3


def test_output_folder_lists_obsolete_commits_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    folder = OutputFolder(spark, str(tmp_path))
    paths = []
    for _ in range(2):
        with folder.commit() as run:
            run.write("numbers", spark.range(1))
            assert folder.obsolete() == []
        paths.append(run.path)
    assert len(list(tmp_path.iterdir())) == 3
    assert folder.obsolete() == paths[:1]


def test_batch_replay_is_idempotent(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path))
    for batch_id in (1, 2, 2, 1):
        table.append(spark.range(batch_id), batch_id)
    assert_same_rows(table.read(), [(0,), (0,), (1,)])
    assert_same_rows(table.read(matching=spark.range(1, 5)), [(1,)])


def test_upserts_and_deletes_survive_compaction(spark, tmp_path):
    def make_df(*rows):
        return spark.createDataFrame(list(rows), "key string, value int")

    table = KeyedTable(spark, str(tmp_path), ["key"], max_deltas=2)
    table.append(make_df(("a", 1), ("b", 1), (None, 1)), 1)
    table.append(make_df(("a", 2)), 2, delete=make_df(("a", 0), ("b", 0)))
    table.append(make_df((None, None)), 3)
    assert_same_rows(table.read(), [("a", 2), (None, None)])
    assert [commit.full for commit in OutputFolder(spark, str(tmp_path)).current()] == [
        True,
        False,
    ]


def test_counters_accumulate_across_compactions(spark, tmp_path):
    table = CounterTable(spark, str(tmp_path), max_deltas=1)
    for n in (1, 10, 100):
        table.append(
            spark.createDataFrame([("a", n), ("a", n)], "key string, n bigint")
        )
    assert_same_rows(table.read(), [("a", 222)])


def test_checkpoint_can_be_joined_to_its_source_without_aqe(spark):
    df = spark.range(3).toDF("key")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert df.join(checkpoint(df.groupBy("key").count()), "key").count() == 3


def test_scratch_paths_are_inside_shared_folder(spark):
    assert Location(spark, get_shared_folder(spark)).contains(
        Location(spark, make_scratch_path(spark, "x"))
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_location_contains_resolves_dot_segments_and_symlinks(spark, tmp_path):
    (tmp_path / "data").mkdir()
    (tmp_path / "link").symlink_to(tmp_path / "data")
    location = Location(spark, f"{tmp_path}/data/")
    contained_paths = [
        f"{tmp_path}/data",
        f"file://{tmp_path}/data/out",
        f"{tmp_path}/x/../data/y",
        f"{tmp_path}/link/out",
    ]
    assert all(location.contains(Location(spark, path)) for path in contained_paths)
    assert not location.contains(Location(spark, f"{tmp_path}/data2"))


def test_compaction_is_skipped_while_deltas_are_smaller_than_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], max_deltas=1)
    for size in (100_000, 1, 1, 1):
        table.append(spark.range(size))
    assert len(list(tmp_path.glob("*-full-*"))) == 1
    assert table.read().count() == 100_000
