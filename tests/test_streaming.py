"""Streaming and merge output is independent of arrival order, batch boundaries, failures and replays."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playfactor.operators import fold_in
from playfactor.operators.moments import vector_shape
from playfactor.queries import streams
from playfactor.sources.schemas import LISTENS
from playfactor.streaming import jobs
from playfactor.streaming.runner import MicroBatch
from tests import brute_force
from tests.comparison import assert_same_rows, run_sql
from tests.odd_tables import MIDNIGHT, write_table

# For each job: its source table, its static inputs (tables or model), and the SQL for its expected result.
JOBS = {
    jobs.count_listens: ("listens", [], streams.STREAM_LISTEN_COUNTS_SQL),
    jobs.encode_plays: ("plays_train", ["model"], streams.STREAM_ENCODE_PLAYS_SQL),
    jobs.watch_hit_rate: (
        "listens",
        ["ranked_lists"],
        streams.STREAM_LIST_HIT_RATE_SQL,
    ),
    jobs.watch_staleness: ("listens", ["model"], streams.STREAM_MODEL_STALENESS_SQL),
    jobs.answer_users: (
        "plays_validation",
        ["model"],
        streams.STREAM_RECOMMEND_USERS_SQL,
    ),
}


@pytest.fixture
def run_roughly(tmp_path, monkeypatch):
    """Run a job on a table split randomly into three files, failing once before and once after a batch commit."""
    input_dir = tmp_path / "inbox"
    original_commit = MicroBatch.commit
    input_dir.mkdir()

    def fail_before_commit(*_, **__):
        raise OSError("stopped")

    def fail_after_commit(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise OSError("stopped")

    def run(table_path, job):
        table = pq.read_table(table_path)
        splits = np.array_split(np.random.default_rng(1).permutation(len(table)), 3)
        for file_index, (row_indices, failing_commit) in enumerate(
            zip(splits, (fail_before_commit, fail_after_commit, None))
        ):
            pq.write_table(table.take(row_indices), input_dir / f"{file_index}.parquet")
            if failing_commit:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="stopped"
                ):
                    patch.setattr(MicroBatch, "commit", failing_commit)
                    job(str(input_dir), str(tmp_path / "output"))
        return job(str(input_dir), str(tmp_path / "output"))

    return run


@pytest.mark.parametrize("job", JOBS)
def test_stream_processes_each_row_exactly_once(spark, odd, run_roughly, job):
    source, static_inputs, expected_sql = JOBS[job]
    paths = [
        odd.folder if name == "model" else odd.path(name) for name in static_inputs
    ]
    result = run_roughly(
        odd.path(source),
        lambda input_dir, output_dir: job(
            spark, input_dir, *paths, output_dir, files_per_batch=1
        ),
    )
    expected = run_sql(expected_sql, odd.folder)
    assert_same_rows(result.select(expected.column_names), expected)


def test_track_can_leave_and_reenter_daily_top_k(spark, odd, run_roughly):
    def run_job(input_dir, output_dir):
        return jobs.rank_daily_tracks(
            spark, input_dir, output_dir, k=3, files_per_batch=1
        )

    result = run_roughly(odd.path("listens"), run_job)
    assert_same_rows(
        result,
        run_sql(
            f"FROM ({streams.STREAM_DAILY_TOP_TRACKS_SQL}) WHERE pos <= 3", odd.folder
        ),
    )


def test_streamed_user_vectors_use_all_listens(spark, odd, run_roughly):
    def run_job(input_dir, output_dir):
        return jobs.update_user_vectors(
            spark, input_dir, odd.folder, output_dir, files_per_batch=1
        )

    result = run_roughly(odd.path("listens"), run_job)
    tracks = brute_force.read_vectors(odd, "track")
    counts = [row for row in brute_force.listen_counts(odd) if row[1] in tracks]

    vectors = {row.user_id: np.array(row.features) for row in result.collect()}
    brute_force.assert_same_vectors(vectors, brute_force.solve(counts, tracks))
    assert all(
        row.tracks == sum(user == row.user_id for user, *_ in counts)
        for row in result.collect()
    )
    assert_same_rows(streams.stream_user_vectors(spark, odd.folder), result)


def test_single_listen_batch_rewrites_one_partition_and_reuses_catalog(
    spark, odd, tmp_path, monkeypatch
):
    listens = pq.read_table(odd.path("listens"))
    (tmp_path / "inbox").mkdir()
    pq.write_table(listens, tmp_path / "inbox" / "0.parquet")
    write_table(
        tmp_path / "inbox" / "1.parquet",
        [(-1, "latecomer", "hit", MIDNIGHT, MIDNIGHT)],
        LISTENS,
    )
    vector_shape_calls = []
    monkeypatch.setattr(
        fold_in,
        "vector_shape",
        lambda df: vector_shape_calls.append(df) or vector_shape(df),
    )

    jobs.update_user_vectors(
        spark,
        str(tmp_path / "inbox"),
        odd.folder,
        str(tmp_path / "users"),
        files_per_batch=1,
    )
    jobs.rank_daily_tracks(
        spark, str(tmp_path / "inbox"), str(tmp_path / "days"), files_per_batch=1
    )

    assert len(vector_shape_calls) == 1
    for table in ("users/plays", "users/vectors", "days/lists"):
        assert len(list(tmp_path.glob(f"{table}/0000000001-*/part=*"))) > 1
        assert len(list(tmp_path.glob(f"{table}/0000000002-*/part=*"))) == 1
