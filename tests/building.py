"""Row builders and random generators for small test datasets. All data is synthetic."""

import json
import random
import uuid
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtally import schemas
from playtally.functions.times import MAX_EPOCH_MS

START = datetime(2026, 1, 1)
START_MS = 1_767_225_600_000
DAY_MS = 86_400_000

TABLE_SCHEMAS = {
    "topic_messages": schemas.MESSAGES,
    "event_batches": schemas.EVENT_FEED,
    "backfill_events": schemas.BACKFILL_EVENTS,
    "raw_events": schemas.RAW_EVENTS,
    "staged_events": schemas.STAGED_EVENTS,
    "load_state": schemas.LOAD_STATE,
}


def day(number: int) -> date:
    """Return the date ``number`` days after ``START``."""
    return START.date() + timedelta(days=number)


def _to_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows``, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def append_parquet_file(directory: Path, schema: StructType, rows: list[dict]) -> None:
    """Write ``rows`` to a new Parquet file in ``directory``."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(schema, rows), directory / f"{uuid.uuid4().hex}.parquet"
    )


def write_snapshot(directory: Path, tables: dict[str, list[dict]]) -> str:
    """Write a snapshot of ``tables`` and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def make_event(
    user: str,
    name: str | None,
    on: int | None = 0,
    minute: float = 0,
    usd: str | None = "0",
    **overrides,
) -> dict:
    """Build a staged event ``on`` days after ``START``, or with a null event time if ``on`` is None."""
    event_ts = None if on is None else START + timedelta(days=on, minutes=minute)
    return {
        "user_id": user,
        "event_name": name,
        "event_ts": event_ts,
        "event_date": event_ts and event_ts.date(),
        "updated_at": event_ts or START,
        "revenue_usd": usd and Decimal(usd),
        **overrides,
    }


def assign_event_ids(events: list[dict]) -> list[dict]:
    """Assign sequential IDs to events that do not have one."""
    return [{"event_id": f"e{n:06d}", **row} for n, row in enumerate(events)]


def make_staged_df(spark: SparkSession, events: list[dict]) -> DataFrame:
    """Create a DataFrame of ``events`` with the staging schema."""
    return make_df(spark, schemas.STAGED_EVENTS, assign_event_ids(events))


def make_raw_event(event_id: str | None, version: int | None = 0, **overrides) -> dict:
    """Build a raw session start event with ``updated_at`` set to ``version`` milliseconds after ``START``."""
    updated_at = None if version is None else START_MS + version
    defaults = {"user_id": "u", "event_name": "session_start", "event_ts": START_MS}
    return {"event_id": event_id, "updated_at": updated_at, **defaults, **overrides}


def make_message(offset: int, payload: dict | str | None) -> dict:
    """Build a topic message, serializing a dict payload as JSON."""
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return {
        "msg_offset": offset,
        "msg_key": "u",
        "payload": text,
        "received_at": START + timedelta(minutes=offset),
    }


def generate_edge_case_events(seed: int, count: int = 2500) -> list[dict]:
    """Generate low-cardinality staged events to cover combinations of ties, nulls and boundary values.

    The data is skewed: one user and one session each account for a third of the rows. The dates span
    a daylight saving time transition.
    """
    rng = random.Random(seed)
    users = ["", " u1", "U1", "\uff5e", "\U0001f3ae", *(f"u{n}" for n in range(90))]
    event_names = ["session_start", "level_complete"] * 4 + [
        "session_end",
        "level_start",
        "ad_impression",
    ] * 2
    event_names += [
        "user_register",
        "iap_purchase",
        "user_churn",
        "unheard_of",
        "",
        None,
    ]
    rows = []
    for n in range(count):
        user = "guest" if rng.random() < 1 / 3 else rng.choice(users)
        first_day = 30 + sum(map(ord, user)) % 9
        row = make_event(
            user,
            rng.choice(event_names),
            on=rng.choice(
                [
                    None,
                    -20434,
                    -20455,
                    *(first_day + d for d in (0, 0, 0, 1, 2, 7, 8, 14, 22, 30) * 3),
                ]
            ),
            minute=rng.choice([0, 0, 15, 30, 60, 60.0001, 150, 1410, 1439.9999]),
            usd=rng.choice([None, "0", "0.000001", "0.99", "0.99", "4.99"]),
            event_id=f"{rng.choice('aAz\uff5e\U0001f3ae')}{n}",
            session_id=(
                "busy"
                if rng.random() < 1 / 3
                else rng.choice([None, "", *(f"{user}{k}" for k in range(4))])
            ),
            platform=rng.choice(["ios"] * 5 + ["android", "", None]),
            country=rng.choice(["NA"] * 5 + ["DE", "", None]),
            app_version=rng.choice(["1.0"] * 5 + ["1.1", "", None]),
            device_model=rng.choice(
                [
                    None,
                    "",
                    " a, b ",
                    'say "hi"\\',
                    "two\nlines",
                    "cr\r\nlf",
                    "#1",
                    "null",
                    "ü",
                ]
            ),
            level=rng.choice([None, -1, 0, 1, 1, 1, 2, 2, 9999]),
            result=rng.choice(["win", "fail", "fail", "draw", "", None]),
            duration_sec=rng.choice([None, -5, 0, 900, 1800, 3600, 43200]),
        )
        rows.append(
            row | rng.choice([{}] * 18 + [{"event_ts": None}, {"event_date": None}])
        )
    return rows


def _generate_edge_case_raw_event(rng: random.Random, event_ids: list) -> dict:
    timestamps = [
        START_MS + 30 * DAY_MS + ms
        for ms in (-300_001, -300_000, -299_999, 0, 0, 1, DAY_MS, 8 * DAY_MS)
    ] * 3
    timestamps += [None, 0, -1, START_MS // 1000]

    def choose_padded(*values):
        value = rng.choice(values)
        return value and rng.choice(
            ["", "", " ", "\t\n", "\u00a0", "\x1f"]
        ) + value + rng.choice(["", "\u3000 "])

    return {
        "event_id": rng.choice(event_ids),
        "user_id": rng.choice([None, "", " u1", "u1", "u2", "u3", "guest", "guest"]),
        "session_id": rng.choice([None, "", "s1"]),
        "event_name": choose_padded(
            "SESSION_START",
            "user_register",
            "IAP_Purchase",
            "ad_impression",
            "level_start",
            None,
        ),
        "event_ts": rng.choice([*timestamps, START_MS * 1000]),
        "platform": choose_padded("IOS", "android", " ", None),
        "country": choose_padded("in", "NA", "", None),
        "app_version": choose_padded("4.0.0-RC1", None),
        "device_model": choose_padded('a "b"\\', None),
        "level": rng.choice([None, -1, 1, 2]),
        "result": choose_padded("WIN", "fail", None),
        "duration_sec": rng.choice([None, 0, 60]),
        "revenue_usd": rng.choice([None, Decimal(-1), Decimal(0), Decimal("4.99")]),
        "currency": choose_padded("inr", None),
        "updated_at": rng.choice(timestamps),
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all six tables with overlapping event IDs. One hot event ID makes up a third of each feed."""
    rng = random.Random(seed)
    events = generate_edge_case_events(seed)
    staged_ids = [row["event_id"] for row in events[:60]]
    event_ids = [
        None,
        None,
        "",
        " ",
        *staged_ids,
        *(f"new{n}" for n in range(60)),
        *["hot"] * 60,
    ]

    def generate_payload() -> str | None:
        fields = {
            name: value
            for name, value in _generate_edge_case_raw_event(rng, event_ids).items()
            if rng.random() < 0.97
        }
        fields |= rng.choice(
            [{}] * 9
            + [
                {"level": " 7 "},
                {"level": ""},
                {"level": "x"},
                {"extra": {"a": [1, True]}},
            ]
        )
        text = json.dumps(fields, default=float, indent=rng.choice([None, None, 1]))
        return rng.choice([text] * 30 + [None, "", "[]", text[:20], text + text])

    def to_backfill_record(row: dict) -> dict:
        record = {
            name: None if value is None else str(value) for name, value in row.items()
        }
        for name in ("event_ts", "updated_at"):
            time_suffixes = [
                "",
                "T00:00:00Z",
                " 23:59:59.9999999",
                "T01:00:00+01:00",
                "T00:15:00-00:30",
                "T25:00:00",
            ]
            record[name] = rng.choice(
                ["2026-01-31", "2026-02-01", "2026-03-08"]
            ) + rng.choice(time_suffixes)
        return record | rng.choice(
            [{}] * 9
            + [{"level": "12.0"}, {"revenue_usd": "2,99"}, {"duration_sec": ""}]
        )

    messages = [make_message(offset, generate_payload()) for offset in range(400)]
    feed = [
        {
            "feed_offset": n,
            "batch_no": 1 + n // 150,
            **_generate_edge_case_raw_event(rng, event_ids),
        }
        for n in range(400)
    ]
    raw_by_id = {
        row["event_id"]: row
        for row in (
            _generate_edge_case_raw_event(rng, event_ids[2:]) for _ in range(200)
        )
    }
    raw_by_id["far"] = make_raw_event("far", updated_at=START_MS * 1000)
    watermarks = {
        "raw.game_events": START_MS + 30 * DAY_MS,
        "staging.game_events": START_MS + 30 * DAY_MS,
        "idle": 0,
    }
    return {
        "staged_events": events,
        "topic_messages": messages + rng.choices(messages, k=60),
        "event_batches": feed + rng.choices(feed, k=60),
        "raw_events": list(raw_by_id.values()),
        "backfill_events": [
            {
                "line_no": n,
                **to_backfill_record(_generate_edge_case_raw_event(rng, event_ids)),
            }
            for n in range(300)
        ],
        "load_state": [
            {"asset_key": key, "last_updated_at": watermark}
            for key, watermark in watermarks.items()
        ],
    }


def generate_sparse_extreme_tables(seed: int) -> dict[str, list[dict]]:
    """Generate sparse edge-case tables with most dates and groups missing and values at their type limits."""
    rng = random.Random(seed)
    tables = {
        name: rng.sample(rows, min(len(rows), 150))
        for name, rows in generate_edge_case_tables(seed).items()
    }
    extremes = [
        {name: value}
        for name in ("level", "duration_sec")
        for value in (2**31 - 1, -(2**31))
    ]
    extremes += [
        {"revenue_usd": Decimal(amount)} for amount in ("999999999999.999999", "-5")
    ]
    extremes += [
        {"event_ts": ts, "event_date": ts.date()}
        for ts in (datetime(1677, 9, 22), datetime(2262, 4, 11))
    ]
    for row in tables["staged_events"][:50]:
        row.update(rng.choice(extremes))
    for row in tables["raw_events"][:10] + tables["event_batches"][:10]:
        row[rng.choice(["event_ts", "updated_at"])] = rng.choice(
            [2**63 - 1, -(2**63), MAX_EPOCH_MS, -MAX_EPOCH_MS]
        )
    tables["load_state"] = [
        {"asset_key": str(watermark), "last_updated_at": watermark}
        for watermark in (2**63 - 1, -(2**63), 1)
    ]
    return tables
