"""Small tables of edge-case rows. All IDs, tags and invalid values are synthetic test data."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playfactor.sources.folder import TABLES

RANK = 20

# IDs that differ only in case, padding or Unicode normalization, and two whose sort order is reversed in UTF-16.
EDGE_CASE_IDS = [
    "",
    " ",
    "a",
    "A",
    " a",
    "a ",
    "é",
    "é",
    "～",
    "\U0001f3b5",
    "x" * 1000,
]
USERS = ["guest", *EDGE_CASE_IDS, *(f"user{i}" for i in range(18))]
TRACKS = ["hit", *EDGE_CASE_IDS, *(f"track{i}" for i in range(36))]

MIDNIGHT = datetime(2024, 3, 1, tzinfo=UTC)


def write_table(path: Path, rows: list[tuple], schema: str) -> str:
    """Write rows as one Parquet file, and return its path."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        path,
    )
    return str(path)


def write_folder(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table to ``<name>.parquet``, and return the folder path."""
    for name, table_rows in tables.items():
        write_table(folder / f"{name}.parquet", table_rows, TABLES[name])
    return str(folder)


def rows() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every table, keyed by table name."""
    rng = random.Random(7)
    return {
        "plays_train": _make_training_plays(rng),
        "plays_validation": _make_plays(rng, [*USERS[:6], "stranger", None], 40),
        "plays_test": _make_plays(
            rng, [*USERS[5:16], USERS[-1], "guest", "stranger", None], 120
        ),
        "user_factors": _factors(rng, [*USERS[:-3], "dormant"]),
        "track_factors": _factors(rng, [*TRACKS[:-4], "unplayed"]),
        "ranked_lists": _make_ranked_lists(rng),
        "listens": _make_listens(rng),
        "track_metadata": _make_metadata(rng),
        "track_tags": _make_tags(rng),
        "track_audio": _make_audio(rng),
        "tuning_trials": _make_trials(rng),
    }


def _make_plays(rng: random.Random, users: list, size: int) -> list[tuple]:
    counts = [1, 1, 1, 1, 2, 3, 4, 7, 8, 900, 0, -1, None]
    tracks = [*TRACKS, *["hit"] * 8, None]
    plays = [
        (rng.choice(users), rng.choice(counts), rng.choice(tracks)) for _ in range(size)
    ]
    return plays + plays[: size // 10] + [(users[0], 1, f"only among {size}")]


def _make_training_plays(rng: random.Random) -> list[tuple]:
    edge_cases = [
        (None, 3, "only without user"),
        ("silent", 0, "hit"),
        ("guest", 0, "mute"),
        ("once", 1, "hit"),
    ]
    return (
        _make_plays(rng, [*USERS, None], 330)
        + _make_plays(rng, ["guest"], 170)
        + edge_cases
    )


def _factors(rng: random.Random, labels: list[str]) -> list[tuple]:
    """Generate factors with non-contiguous IDs (some over 32 bits) and zero, duplicate, tiny and large-norm vectors."""
    numeric_ids = rng.sample([*range(0, 90, 3), *range(2**40, 2**40 + 30)], len(labels))
    vectors = [[rng.gauss(0, 0.2) for _ in range(RANK)] for _ in labels]
    vectors[3] = vectors[7] = [0.0] * RANK
    vectors[8:20:2] = [vectors[1]] * 6
    vectors[9] = [value * 1e-4 for value in vectors[9]]
    vectors[11] = [value * 30 for value in vectors[11]]
    return list(zip(numeric_ids, vectors, labels))


def _make_ranked_lists(rng: random.Random) -> list[tuple]:
    def make_entries() -> list | None:
        length = rng.choice([None, 0, 3, 12, 30, 30, 520])
        tracks = rng.choices([*TRACKS, "not in the catalog", None], k=length or 0)
        return (
            None
            if length is None
            else [None if track == "A" else (track, rng.random()) for track in tracks]
        )

    users = [*USERS[:13], "never held out"]
    ranked_lists = [
        (user, ranker, make_entries())
        for user in users
        for ranker in ("Zeta", "alpha", "éta")
    ]
    return [
        *rng.sample(ranked_lists, len(ranked_lists) - 5),
        ("never held out", "idle", None),
    ]


def _make_listens(rng: random.Random) -> list[tuple]:
    """Generate listen events around midnight, including late arrivals, clock skew and duplicate deliveries."""
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    listens = []
    for i in range(300):
        received_at = (
            MIDNIGHT
            + rng.randrange(4) * day
            + rng.choice([-microsecond, 0 * microsecond, day / 2])
        )
        delay = rng.choice(
            [
                0 * microsecond,
                microsecond,
                microsecond,
                day,
                day + microsecond,
                9 * day,
                -day,
                None,
            ]
        )
        user = rng.choice([*USERS, *["guest"] * 15, "newcomer", None])
        track = rng.choice([*TRACKS, *["hit"] * 10, *["fresh"] * 5, None])
        listens.append(
            (
                2**33 + i,
                user,
                track,
                None if delay is None else received_at - delay,
                received_at,
            )
        )
    return listens + rng.choices(listens, k=40)


def _make_metadata(rng: random.Random) -> list[tuple]:
    catalog = [
        (track, rng.choice([1, 2, 2**35, None]), rng.choice([1999, 2020, 0, -5, None]))
        for track in TRACKS
    ]
    return catalog[3:] + catalog[3:9] + [("never listed", 9, 2001)]


def _make_tags(rng: random.Random) -> list[tuple]:
    names = ["rock", "Rock", " ROCK ", "\trock", "jazz", "ЖУК", "жук", "", "  ", None]
    weights = [0, 50, 50, 100, -(2**31), None]
    tags = [
        (rng.choice(TRACKS[:-6]), rng.choice(names), rng.choice(weights))
        for _ in range(150)
    ]
    return tags + tags[:10]


def _make_audio(rng: random.Random) -> list[tuple]:
    features = [
        [rng.gauss(100, 30), 1.0, *(rng.gauss(0, 1) for _ in range(10))] for _ in TRACKS
    ]
    features[-1] = features[10]
    features[:4] = [None, [], features[7][:11], [*features[7], 1.0]]
    features[4:7] = [
        [invalid_value, *features[7][1:]]
        for invalid_value in (None, math.nan, math.inf)
    ]
    return list(zip(TRACKS, features))


def _make_trials(rng: random.Random) -> list[tuple]:
    trials = [
        (
            run,
            trial,
            rng.choice(["raw", "raw", "Raw", "drop1", "log2", None]),
            rng.choice([10, 10, 20, None]),
            rng.choice([0.1, 0.1, 0.1, 1.0, math.nan, math.inf, None]),
            rng.choice([1.0, 1.0, 1.0, None]),
            10,
            (
                0.0
                if run == 1
                else rng.choice([0.0, 0.02, 0.05, 0.05, 1.0, 1.5, -0.1, math.nan, None])
            ),
            rng.choice([0.0, 4.0, 9.5, -1.0, math.inf, math.nan, None]),
        )
        for run in range(12)
        for trial in range(14)
    ]
    return [*trials, *trials[::9], (2**40, 0, None, None, None, None, None, None, None)]
