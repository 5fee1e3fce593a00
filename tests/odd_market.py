"""A small synthetic market dataset in which nearly every row is an edge case.

Timestamps use coarse intervals and values are sampled from short lists, so ties and exact
boundary values are common. The date range spans a daylight saving transition in most time zones
that observe one. The malformed response bodies, object keys and numbers are synthetic.
"""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

from marketlayers.schema import CHANGE_7D, CHANGE_24H, SNAPSHOT_COL
from marketlayers.sources import inputs
from tests.building import (
    coin,
    make_delivery,
    utc_datetime,
    make_quote,
    make_response,
    format_ingestion_timestamp,
    write_parquet,
)

DAYS = 34
MAX_LONG = 2**63 - 1

# The last two IDs sort differently by code point than by UTF-16 code unit.
IDS = ["lead", "Lead", "lead ", "", "peg", "flat", "split", "～", "\U0001f680"]
IDS += [f"coin-{n}" for n in range(18)]
SYMBOLS = ["btc", "BTC", " btc", "eth", "Eth", "é", "", "～", "\U0001f680", None]
PRICE_CHANGES = [
    None,
    math.nan,
    0.0,
    0.004,
    0.005,
    -0.004,
    -0.005,
    1.005,
    -0.125,
    2.675,
    1234.5,
    -7.0,
]
MARKET_CAPS = [None, 0, -5, 10**7, 10**7 - 1, 10**9, 10**9, MAX_LONG, MAX_LONG - 1]
NUMERIC_TEXTS = [
    *("12.7", "-12.7", "1e3", "+5", " 8 ", ".5", "5.", "0", "1.25E2", "1e-3"),
    *(str(MAX_LONG), str(MAX_LONG + 1), "9007199254740993.5", "1e999"),
    *("", "NaN", "Infinity", "n/a", "1,204.50", "7%", "1d", "0x10", None),
]
INVALID_BODIES = [
    *(
        None,
        "",
        " \t\r\n",
        "[]",
        "[ ]",
        "null",
        "7",
        '"text"',
        '{"error": "busy"}',
        "<html>",
    ),
    *(
        '[{"id": "a"}',
        '[{"id": "a"}] x',
        '[{"id": "a"}, 3]',
        '[{"id": "a"}, null]',
        "[[]]",
    ),
    *(
        '[{"id": "a"},]',
        "[{'id': 'a'}]",
        '[{"current_price": NaN}]',
        "[{}] [{}]",
        "[{}], [{}]",
    ),
]


def _random_price(rng: Random, coin_id: str | None, day: int) -> float | None:
    if rng.random() < 0.06:
        return rng.choice([None, math.nan, 0.0, -1.0])
    if coin_id == "peg":
        return rng.choice([0.99, 1.0, 1.01] * 6 + [0.97, 0.98, 1.02, 1.03])
    if coin_id == "flat":
        return 4.0
    if coin_id == "split":
        return rng.uniform(9, 11) * (100 if day < 12 else 1)
    return rng.choice(
        [0.004, 1.005, 9.0, 10.0, 10.0, 11.0, 20.0, 1234.5, rng.uniform(5, 15)]
    )


def _random_last_updated(rng: Random, timestamp: datetime) -> str | None:
    updated = timestamp - timedelta(
        hours=rng.choice([0, 0, 0.5, 1, 2, 2.5, 24, 25, -2, -24, -25])
    )
    return rng.choice(
        [
            format_ingestion_timestamp(updated),
            format_ingestion_timestamp(updated) + "Z",
            updated.isoformat(),
            updated.astimezone(timezone(timedelta(hours=-3.5))).isoformat(),
            rng.choice(
                [None, "", "soon", "2025-02-30T00:00:00Z", "1970-01-01T00:00:00.000Z"]
            ),
        ]
    )


def _random_quote(rng: Random, timestamp: datetime, coin_id: str | None) -> dict:
    day = (timestamp - utc_datetime()).days

    def maybe_edge_case(
        edge_cases: list, default: object, probability: float = 0.15
    ) -> object:
        return rng.choice(edge_cases) if rng.random() < probability else default

    return make_quote(
        timestamp,
        coin_id,
        _random_price(rng, coin_id, day),
        maybe_edge_case(MARKET_CAPS, rng.randrange(1, 40) * 10 ** rng.randrange(6, 9)),
        symbol=maybe_edge_case(SYMBOLS, coin_id),
        name=maybe_edge_case(
            [None, "", "Twin", 'A "quoted" 名前'], f"Coin {coin_id}", 0.05
        ),
        total_volume=maybe_edge_case(
            [None, math.nan, 0.0, -12.7, 1e30, 500.0], rng.choice([99.5, 100.0])
        ),
        circulating_supply=maybe_edge_case(
            [None, math.nan, 0.0], 1e6 if day < 12 else 1e8
        ),
        last_updated=_random_last_updated(rng, timestamp),
        image=maybe_edge_case(
            ["https://logos.invalid/a", "https://logos.invalid/b"], "missing.png", 0.004
        ),
        **{
            CHANGE_24H: rng.choice(PRICE_CHANGES),
            CHANGE_7D: maybe_edge_case(PRICE_CHANGES, None),
        },
    )


def bronze_quotes() -> list[dict]:
    rng, rows = Random(1), []
    for day in (day for day in range(DAYS) if day != 17):
        for fetch_index, hour in enumerate(
            [0, *rng.sample([0.5, 1, 2, 11, 12, 13, 23], 3)]
        ):
            timestamp = utc_datetime(24 * day + hour, micros=rng.choice([0, 0, 0, 1]))
            ids = rng.sample(IDS, 25 if fetch_index == 0 else 3) + [
                "lead",
                rng.choice([None, *IDS]),
            ]
            for coin_id in ids:
                object_id = 100 * day + 10 * fetch_index + rng.randrange(2)
                rows.append(
                    {**_random_quote(rng, timestamp, coin_id), "object_id": object_id}
                )
    # This day's only snapshot has a single row, which is filtered out for its null price.
    rows.append({**make_quote(24 * 17, "lead", price=None), "object_id": 1700})
    return rows + rng.sample(rows, 60)


def text_quotes() -> list[dict]:
    rng = Random(2)
    numeric_cols = [field.name for field in inputs.BRONZE_QUOTES.columns][3:9]
    return [
        _random_quote(rng, utc_datetime(n // 20), "lead")
        | {c: rng.choice(NUMERIC_TEXTS) for c in numeric_cols}
        for n in range(200)
    ]


def late_quotes() -> list[dict]:
    rng, rows = Random(3), []
    for delivery_id in rng.sample(range(1000), 120):
        timestamp = utc_datetime(rng.choice([0, 24, 25, 30, 24 * 17, 24 * DAYS]))
        revised_quote = _random_quote(
            rng, timestamp, rng.choice([None, "new", *IDS[:8]])
        )
        if rng.random() < 0.2:
            revised_quote["current_price"] = None
        rows.append(
            make_delivery(delivery_id, 24 * DAYS + rng.randrange(3), revised_quote)
        )
    return rows + rows[:10]


def market_responses() -> list[dict]:
    rng = Random(4)
    numeric_cases = [3, 12.7, 5.0, -1, 1e3, True, [1], {"usd": 1}, *NUMERIC_TEXTS]

    def make_coin_record(coin_id: str | None) -> dict:
        fields = coin(
            coin_id,
            rng.choice([2.5, rng.choice(numeric_cases)]),
            rng.choice([700, MAX_LONG, rng.choice(numeric_cases)]),
            symbol=rng.choice(SYMBOLS),
            name=rng.choice(['back\\slash "quote"', "名前", "$1", None]),
            total_volume=rng.choice(numeric_cases),
            last_updated=_random_last_updated(rng, utc_datetime()),
            Extra=rng.choice([None, False, "5", 5, 5.5, [], {"id": "nested"}]),
        )
        return {name: value for name, value in fields.items() if rng.random() > 0.08}

    def make_payload() -> str:
        coins = [
            make_coin_record(rng.choice([None, *IDS]))
            for _ in range(rng.choice([1, 2, 6, 60]))
        ]
        return json.dumps(
            coins, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
        )

    bodies = [*INVALID_BODIES, "[{}]", *(make_payload() for _ in range(40))]
    rows = [
        make_response(
            n, rng.randrange(48) * 1.5, body, rng.choice([200] * 12 + [429, None])
        )
        for n, body in enumerate(bodies)
    ]
    for row in rows[::2]:
        row["request_url"] = (
            "https://other.example.invalid/markets?ids=lead,peg%2Cflat,,lead"
        )
    return rows + rng.sample(rows, 10)


def lake_objects() -> list[dict]:
    rng, rows = Random(5), []

    def add_object(object_id: int, key: str, last_modified: datetime) -> None:
        size = rng.choice([0, 900])
        rows.append(
            dict(
                object_id=object_id,
                object_key=key,
                last_modified=last_modified,
                size_bytes=size,
            )
        )

    def format_partition(timestamp: datetime) -> str:
        return f"year={timestamp:%Y}/month={timestamp:%m}/day={timestamp:%d}"

    snapshot_by_object = {
        row["object_id"]: row[SNAPSHOT_COL] for row in bronze_quotes()
    }
    for object_id in rng.sample(
        sorted(snapshot_by_object), len(snapshot_by_object) - 5
    ):
        timestamp = datetime.fromisoformat(snapshot_by_object[object_id]).replace(
            tzinfo=timezone.utc
        )
        partition = format_partition(timestamp + timedelta(days=rng.random() < 0.05))
        delay = timedelta(
            seconds=rng.choice([-5, 2, 300, 301, 7 * 86_400, 7 * 86_400 + 1])
        )
        add_object(
            object_id,
            f"bronze/{partition}/coins_{object_id}.parquet",
            (timestamp + delay).replace(microsecond=0),
        )
    add_object(
        90_000,
        f"bronze/{format_partition(utc_datetime())}/no_rows.parquet",
        utc_datetime(24 * 90),
    )

    valid_patterns = [
        "silver/{}/{}.parquet",
        "gold/{}/top20/{}.parquet",
        "gold/{}/market_stats/{}.parquet",
    ]
    patterns = [
        *valid_patterns * 4,
        *(
            "gold/{}/top20/{}.parquet.crc",
            "gold/{}/top20/tmp/{}.parquet",
            "Silver/{}/{}.parquet",
        ),
        *("gold/{}/{}.parquet", "old/silver/{}/{}.parquet", "silver/{}/{}.parquet\n"),
    ]
    for object_id in range(10_000, 10_200):
        timestamp = utc_datetime(12 * rng.randrange(2 * DAYS + 6))
        partition = (
            format_partition(timestamp)
            if rng.random() > 0.05
            else "year=2025/month=02/day=30"
        )
        add_object(
            object_id,
            rng.choice(patterns).format(partition, f"part-{rng.getrandbits(32):x}"),
            timestamp,
        )
    return rows


def price_lookups() -> list[dict]:
    rng = Random(6)
    return [
        {
            "lookup_id": lookup_id,
            "symbol": rng.choice([*SYMBOLS, "LEAD", "LEAD", "É", "UNKNOWN"]),
            "asked_at": utc_datetime(
                12 * rng.randrange(-2, 2 * DAYS + 2), rng.choice([-1, 0, 1])
            ),
        }
        for lookup_id in range(400)
    ]


def write_edge_case_market(data_dir: Path) -> None:
    tables = {
        inputs.BRONZE_QUOTES: bronze_quotes,
        inputs.TEXT_QUOTES: text_quotes,
        inputs.LATE_QUOTES: late_quotes,
        inputs.MARKET_RESPONSES: market_responses,
        inputs.LAKE_OBJECTS: lake_objects,
        inputs.PRICE_LOOKUPS: price_lookups,
    }
    for table, generate_rows in tables.items():
        write_parquet(Path(table.path(str(data_dir))), generate_rows(), table.columns)
