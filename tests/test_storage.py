"""Schema validation, scratch space, snapshots, stages and model persistence."""

import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from playfactor.model import FactorModel
from playfactor.runtime import files
from playfactor.runtime.files import HadoopFileSystem
from playfactor.runtime.parallel import run_concurrently
from playfactor.runtime.scratch import Scratch, shared_folder
from playfactor.sources import schemas
from playfactor.sources.editions import SnapshotStore
from playfactor.sources.models import load_model, save_model
from playfactor.sources.tables import read_interactions, read_plays
from tests.comparison import assert_same_rows
from tests.odd_tables import write_table


def ids(df):
    return sorted(row.id for row in df.collect())


def make_failing_dataframe(spark):
    """Create a DataFrame that raises an error partway through a write."""
    return spark.range(100).select(
        when(col("id") < 99, col("id")).otherwise(raise_error("stop")).alias("id")
    )


def test_schema_error_reports_all_mismatches(spark, tmp_path):
    path = write_table(tmp_path / "plays", [("u", "3")], "user_id string, count string")
    with pytest.raises(
        schemas.SchemaError,
        match="count is string, not bigint; column track_id is missing",
    ):
        read_plays(spark, path)


def test_read_widens_numeric_types_and_drops_extra_columns(spark, tmp_path):
    path = write_table(
        tmp_path / "plays",
        [("t", "u", 3, 1)],
        "track_id string, user_id string, count int, extra int",
    )
    assert read_plays(spark, path).dtypes == [
        ("user_id", "string"),
        ("count", "bigint"),
        ("track_id", "string"),
    ]


@pytest.mark.parametrize(
    "schema, row",
    [
        (schemas.PLAYS, ("7", 1, "9")),
        ("user_num_id int, track_num_id int, count double", (7, 9, 1.0)),
    ],
)
def test_read_interactions_accepts_raw_and_encoded_schemas(
    spark, tmp_path, schema, row
):
    assert read_interactions(
        spark, write_table(tmp_path / "plays", [row], schema)
    ).collect() == [("7", 1.0, "9")]


@pytest.fixture
def one_pair_model(spark):
    """Return a model whose raw IDs are numeric strings that differ from its encoded IDs."""
    return FactorModel(
        spark.range(1).selectExpr("70L AS id", "'7' AS user_id"),
        spark.range(1).selectExpr("90L AS id", "'9' AS track_id"),
    )


HELD_OUT_LAYOUTS = [
    (schemas.PLAYS, ("7", 1, "9")),
    (schemas.ENCODED_PLAYS, (70, 90, 1)),
    (schemas.TRUTH_LISTS, (70, [90, 90])),
    ("user_id int, label array<int>", (70, [90, None])),
]


def test_scratch_uses_shared_folder_and_cleans_up_on_exit(spark):
    with Scratch(spark) as scratch:
        stored_df = scratch.table(spark.range(3))
        cached_df = scratch.cache(spark.range(4))
        file_path = stored_df.inputFiles()[0]
        assert ids(stored_df) == [0, 1, 2] and cached_df.is_cached
        assert shared_folder(spark).removeprefix("file:") in file_path
    assert not HadoopFileSystem(spark).exists(file_path) and not cached_df.is_cached


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert shared_folder(session) == "hdfs:///shared"


def test_discard_does_not_delete_user_supplied_path(spark, tmp_path):
    HadoopFileSystem(spark).discard(str(tmp_path))
    assert tmp_path.exists()


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, lambda x: 6 // x, [1, 2, 3]) == [6, 3, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda x: 6 // x, [1, 0, 3])


def test_failed_commit_preserves_previous_snapshot(spark, tmp_path):
    SnapshotStore(spark, str(tmp_path)).commit(
        replace={"a": spark.range(2), "b": spark.range(3)}, notes={"step": 1}
    )
    with pytest.raises(Exception, match="stop"):
        SnapshotStore(spark, str(tmp_path)).commit(
            replace={"a": spark.range(9)}, append={"b": make_failing_dataframe(spark)}
        )

    store = SnapshotStore(spark, str(tmp_path))
    assert (ids(store.read("a")), ids(store.read("b")), store.notes) == (
        [0, 1],
        [0, 1, 2],
        {"step": 1},
    )
    store.commit(append={"b": spark.range(1)})
    assert ids(store.read("b")) == [0, 0, 1, 2]


def test_replace_supersedes_data_from_previous_run_without_deleting_it(
    spark, tmp_path, monkeypatch
):
    SnapshotStore(spark, str(tmp_path)).commit(replace={"a": spark.range(5)})
    previous_df = SnapshotStore(spark, str(tmp_path)).read("a")
    monkeypatch.setattr(files, "_own_paths", set())
    SnapshotStore(spark, str(tmp_path)).commit(replace={"a": spark.range(1)})

    assert ids(SnapshotStore(spark, str(tmp_path)).read("a")) == [0]
    assert previous_df.count() == 5


def test_save_model_fully_overwrites_existing_model(spark, odd, small, tmp_path):
    save_model(small.model(), str(tmp_path / "model"))
    save_model(odd.model(), str(tmp_path / "model"))
    moved_path = (tmp_path / "model").rename(tmp_path / "elsewhere")

    assert_same_rows(load_model(spark, str(moved_path)).export(), odd.model().export())
    assert SnapshotStore(spark, str(moved_path)).notes["rank"] == 20
    assert len(list((moved_path / "user_factors").iterdir())) == 1


def test_derived_model_can_overwrite_its_source(spark, odd, tmp_path):
    model = save_model(odd.model(), str(tmp_path))
    save_model(
        FactorModel(model.users.filter("user_id = 'guest'"), model.tracks),
        str(tmp_path),
    )
    assert load_model(spark, str(tmp_path)).users.count() == 1


def test_load_model_raises_if_model_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))
