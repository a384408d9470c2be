"""Builders for small test datasets. All accounts, titles and invalid values are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ebbwatch.sources.feed import FEED_SCHEMA
from ebbwatch.sources.frames import create_local_dataframe
from ebbwatch.sources.logs import LOG_SCHEMA

CANCEL_PAGE = "Cancellation Confirmation"
START = datetime(2018, 9, 30, 21, 17, 43, 250_000)
AS_OF = datetime(2018, 11, 20)
ONE_MICROSECOND = timedelta(microseconds=1)

LOG_ARROW_SCHEMA = to_arrow_schema(LOG_SCHEMA)
FEED_ARROW_SCHEMA = to_arrow_schema(FEED_SCHEMA)

_PAGES = [
    *["NextSong"] * 25,
    *["Thumbs Up", "Thumbs Down"] * 2,
    *(
        "Downgrade",
        "Submit Downgrade",
        "Roll Advert",
        "Error",
        "Upgrade",
        "Submit Upgrade",
    ),
    *("Add to Playlist", "Add Friend", "Help", "About", "Settings", "Save Settings"),
    *("Home", "nextsong", " Help", "", None),
]
_TITLES = ["a", "A", "a ", "", None, "é", "é", "\U0001f3b5", "～", 'x,"y"\nz']
_TITLES += [f"title {i}" for i in range(15)]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "NaT",
    "2018-11-2",
    "22/11/2018 10:00:00",
    "2018-02-30 10:00:00",
]


def event(
    user_id: object, ts: datetime | str, page: str | None = "NextSong", **columns
) -> dict:
    """Build a log row. Unspecified columns are null."""
    timestamp = datetime.fromisoformat(ts) if isinstance(ts, str) else ts
    return {"user_id": user_id, "ts": timestamp, "page": page, **columns}


def assign_event_ids(events: Iterable[dict]) -> list[dict]:
    """Assign event IDs in input order, preserving any existing IDs."""
    return [
        {"event_id": event_id, **row} for event_id, row in enumerate(events, start=1)
    ]


def make_log_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    return create_local_dataframe(spark, assign_event_ids(events), LOG_SCHEMA)


def write(path: Path, rows: Sequence[dict], schema: pa.Schema) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    return str(path)


def make_dirty_events(seed: int, users: int = 36) -> list[dict]:
    """Generate 51 days of dirty, out-of-order events, skewed so user 0 has about a third of them."""
    rng = random.Random(seed)

    def maybe_corrupt(dirty_values: Sequence, clean_value: object) -> object:
        return rng.choice(dirty_values) if rng.random() < 0.08 else clean_value

    events = []
    for user_id in [0] * (users // 2) + list(range(1, users)):
        registered_at = START + timedelta(hours=user_id * 67 - 1_100)
        last_day = 51 if user_id % 3 == 0 else rng.randint(3, 51)
        for _ in range(rng.choice([1, 5, 15, 45])):
            day = max(0, last_day - rng.expovariate(1 / 9))
            ts, session_id = START + timedelta(days=day * 0.999), rng.randrange(40)
            for item in range(rng.randint(1, 5)):
                ts += timedelta(milliseconds=rng.choice([0, rng.randrange(400_000)]))
                row = event(
                    maybe_corrupt([None, user_id], user_id),
                    ts,
                    rng.choice(_PAGES),
                    session_id=maybe_corrupt([None], session_id),
                    item_in_session=maybe_corrupt([None], item),
                    level=maybe_corrupt(
                        [None, "Paid", "trial"], rng.choice(["free", "paid"])
                    ),
                    gender=maybe_corrupt([None, "m", "X"], "MF"[user_id % 2]),
                    registration=maybe_corrupt(
                        [None, registered_at - timedelta(days=9)], registered_at
                    ),
                    artist=rng.choice(_TITLES),
                    song=rng.choice(_TITLES),
                    length=maybe_corrupt(
                        [None, math.nan, 0.0], rng.randrange(1, 2_400) / 8
                    ),
                )
                events += [row] * maybe_corrupt([2, 3], 1)
        if user_id % 3 == 1 or user_id == 0:
            cancelled_at = START + timedelta(days=last_day - rng.uniform(0, 3))
            events += [
                event(user_id, cancelled_at, CANCEL_PAGE, registration=registered_at)
            ] * maybe_corrupt([2], 1)
            events.append(event(user_id, cancelled_at, "Home"))

    # Cover both sides of window boundaries, and an hour skipped by DST in the session time zone.
    boundaries = [START + timedelta(days=days) for days in (7, 13, 19, 20, 30, 51)]
    boundaries += [AS_OF - timedelta(days=20), AS_OF, datetime(2018, 11, 4, 0, 30)]
    events += [
        event(3, ts, session_id=900)
        for boundary in boundaries
        for ts in (boundary - ONE_MICROSECOND, boundary)
    ]
    events += [
        event(None, START),
        event(None, START + timedelta(days=25), CANCEL_PAGE),
        event(6, START + timedelta(days=32), length=math.inf, registration=START),
        event(999, START + timedelta(days=49), None),
    ]
    rng.shuffle(events)
    return assign_event_ids(events)


def make_dirty_deliveries(
    seed: int, existing_events: Sequence[dict], num_batches: int = 5
) -> list[dict]:
    """Generate feed rows with new, redelivered, re-timestamped, duplicate and malformed events."""
    rng = random.Random(seed)

    def format_dirty_timestamp(timestamp: datetime | None) -> str | None:
        if timestamp is None or rng.random() < 0.1:
            return rng.choice(_INVALID_TIMESTAMPS)
        epoch_millis = (timestamp - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
        return rng.choice(
            [str(timestamp), f" {timestamp.isoformat()} ", str(epoch_millis)]
        )

    rows = []
    for batch_no in range(1, num_batches + 1):
        for event_id in rng.sample(
            range(len(existing_events) - 60, len(existing_events) + 60), 50
        ):
            source = rng.choice(existing_events)
            raw_timestamps = {
                name: format_dirty_timestamp(source.get(name))
                for name in ("ts", "registration")
            }
            row = source | raw_timestamps | {"event_id": event_id, "batch_no": batch_no}
            rows += [row] * rng.choice([1, 1, 1, 3])
    rng.shuffle(rows)
    return rows


def make_edge_case_scores(seed: int) -> list[dict]:
    """Generate holdout trials with continuous, tied, constant, saturated and single-class scores."""
    rng = random.Random(seed)
    rows = []
    for i in range(900):
        trial_id = i % 5 + 1
        label = int(rng.random() < 0.35)
        base_score = min(1.0, max(0.0, rng.gauss(0.4 + 0.2 * label, 0.3)))
        saturated_score = (
            base_score**40 if base_score < 0.5 else 1 - (1 - base_score) ** 12
        )
        score = [base_score, round(base_score, 1), 0.5, saturated_score, base_score][
            trial_id - 1
        ]
        if rng.random() < 0.05:
            score = rng.choice([None, math.nan, -0.1, 1.5, math.inf])
        if rng.random() < 0.05:
            label = rng.choice([None, 2])
        label = 0 if trial_id == 5 else label
        rows.append(
            dict(trial_id=trial_id, fold=i % 3, user_id=7, cancelled=label, score=score)
        )
    return rows


def write_dirty_tables(folder: Path) -> Path:
    """Write a complete data directory of small, dirty tables. The training log spans several files."""
    rng = random.Random(0)
    train_events = make_dirty_events(1)
    for part in range(3):
        write(
            folder / "train_log.parquet" / f"part-{part}.parquet",
            train_events[part::3],
            LOG_ARROW_SCHEMA,
        )
    write(
        folder / "score_log.parquet", make_dirty_events(2, users=12), LOG_ARROW_SCHEMA
    )
    write(
        folder / "log_feed.parquet",
        make_dirty_deliveries(3, train_events),
        FEED_ARROW_SCHEMA,
    )

    def write_table(
        name: str, rows: Iterable[Sequence], **column_types: pa.DataType
    ) -> None:
        records = [dict(zip(column_types, row)) for row in rows]
        write(folder / f"{name}.parquet", records, pa.schema(column_types))

    long = pa.int64()
    integer = pa.int32()
    double = pa.float64()
    watch_list_rows = [
        (0, "care"),
        (0, "billing"),
        (4, None),
        (None, "care"),
        (12345, "care"),
    ]
    write_table("watch_list", watch_list_rows, user_id=long, desk=pa.string())
    holdout_rows = (row.values() for row in make_edge_case_scores(4))
    column_types = {
        "trial_id": long,
        "fold": integer,
        "user_id": long,
        "churned": integer,
    }
    write_table("holdout_scores", holdout_rows, **column_types, score=double)

    probabilities = [None, math.nan, 0.0, 0.25, 0.5, 0.75, 1.0]
    member_rows = [
        (
            run_id,
            user_id,
            member_no,
            rng.choice(probabilities),
            rng.choice([user_id % 2, None, 2]),
        )
        for run_id in (1, 2, 3, 4)
        for user_id in range(30)
        for member_no in range(rng.randint(1, 5))
    ]
    column_types = {
        "run_id": long,
        "user_id": long,
        "member_no": integer,
        "probability": double,
    }
    write_table(
        "member_scores",
        member_rows + member_rows[::4],
        **column_types,
        has_activity=integer,
    )
    run_rows = [
        (1, AS_OF, 0.25, 0.5),
        (2, AS_OF, None, math.nan),
        (3, AS_OF, math.nan, 0.49),
    ]
    column_types = {"run_id": long, "as_of": pa.timestamp("us"), "threshold": double}
    write_table(
        "model_runs",
        [*run_rows, (9, AS_OF, 0.1, None)],
        **column_types,
        inactive_rate=double,
    )
    return folder
