"""Small, fully synthetic tables covering the edge cases that the schemas allow.

Values are drawn from small pools, so ties, duplicates, nulls and key collisions are common. The
data is also skewed: one auction, one user and one store each account for about a third of the rows.
"""

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from gavelmart import schemas
from gavelmart.plans.bidding.clock import CLOCK_START
from tests.support import to_arrow_table

USERS = [
    "ann",
    "Ann",
    "a",
    "ab",
    "d",
    "da",
    "",
    "é",
    "￮",
    "😀",
    *(f"b{n}" for n in range(25)),
]
TEXTS = [
    None,
    "",
    " lamp ",
    'a 7" | "reel"',
    "None",
    "empty",
    "one\ntwo\r\n",
    "back\\",
    "é😀",
]
LOCATIONS = [None, "", "New York", "New York", "new york", "New York ", "None", "empty"]
CATEGORIES = [
    None,
    "Art",
    "Art",
    "art",
    "Art ",
    "Books",
    "Coins",
    "Maps",
    "￮",
    "😀",
    "",
]
AMOUNTS = [None, -999, -1, 0, 10, 10, 20, 25, 25.01, 30, 39.99, 40, 50, 100, 100.01]
# This local time doesn't exist in the test session's time zone (DST gap).
DST_GAP_TIME = datetime(2002, 4, 7, 2, 30)

DOLLAR_STRINGS = [
    None,
    "",
    "$10.00",
    "$10",
    "$1,204.75",
    "-$5",
    "$.5",
    "$7.",
    "$2.50 ea.",
    "$0.005",
]
DOLLAR_STRINGS += ["$150.00", "$99999999999999999", "$9999999999999999.994", "٣"]
TIMESTAMP_STRINGS = [
    None,
    "",
    "Dec-07-01 18:04:59",
    "12-07-01 18:04:59",
    "\tDec-08-01 00:00:00\n",
]
TIMESTAMP_STRINGS += [
    "Dec-07-01",
    "Apr-07-02 02:30:00 local",
    "Feb-29-01 10:00:00",
    "Feb-29-00 10:00:00",
]
TIMESTAMP_STRINGS += [
    "DEC-07-01 18:04:59",
    "Jan-01-99 24:00:00",
    "Jan-01-99 23:59:60",
    "13-01-01 01:01:01",
]
NUMBER_STRINGS = [
    None,
    "0",
    "0",
    "00",
    "1",
    "2",
    "-3",
    "1001",
    "+4",
    " 5",
    "5\n",
    "2147483648",
    "n/a",
]


def write(data_dir: Path, seed: int) -> str:
    """Write all sixteen tables to `data_dir` as Parquet and return the directory path."""
    rng = Random(seed)
    attempts, ticks = _generate_attempts_and_ticks(rng)
    tables = {
        "auction_files": _generate_files(rng),
        "staging_records": _generate_staging_records(rng),
        "bid_attempts": attempts,
        "clock_ticks": ticks,
        **_generate_auction_tables(rng),
        **_generate_retail_tables(rng),
        **_generate_history_tables(Random(seed)),
        "listing_attempts": list(attempts),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            to_arrow_table(schemas.TABLE_SCHEMAS[name], rows),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def _random_item_id(rng: Random) -> int | None:
    return rng.choice([1, rng.randint(2, 5), rng.choice([None, *range(1, 46)])])


def _random_user_id(rng: Random) -> str | None:
    return rng.choice(["ann", *rng.choices([None, "stranger", *USERS], k=2)])


def _random_timestamp(rng: Random) -> datetime | None:
    base_time = CLOCK_START + timedelta(minutes=10 * rng.randint(-9, 9))
    return rng.choice(
        [None, DST_GAP_TIME, base_time + timedelta(microseconds=5), *[base_time] * 9]
    )


def _generate_auction_tables(rng: Random) -> dict[str, list]:
    choice = rng.choice
    start_time = CLOCK_START - timedelta(hours=1)
    end_time = CLOCK_START + timedelta(days=2)
    auctions = [
        (
            item_id,
            choice(TEXTS),
            choice(AMOUNTS),
            choice(AMOUNTS),
            choice(AMOUNTS),
            choice([None, -2, 0, 0, 3]),
        )
        + (
            choice([start_time, _random_timestamp(rng)]),
            choice([end_time, _random_timestamp(rng)]),
        )
        + (_random_user_id(rng), choice(TEXTS))
        for item_id in range(6, 44)
    ]
    # Hot keys: auctions with rising bids, a null or negative bid count, or a buy price reached midway.
    hot_auctions = [
        (1, 0, None),
        (2, None, 30),
        (3, -45, None),
        (4, 2, 100),
        (5, 0, 45),
    ]
    long_text = '"\n' * 25000
    for item_id, bid_count, buy_price in hot_auctions:
        auctions.append(
            (
                item_id,
                "busy",
                10,
                10,
                buy_price,
                bid_count,
                start_time,
                end_time,
                "b1",
                long_text,
            )
        )
    ratings = [None, -3, -2, 0, 20, 25, 26, 35, 40, 1000, 1001, 3000, 4000]
    return {
        "auctions": auctions,
        "auction_users": [
            (user_id, choice(ratings), choice(LOCATIONS), choice(LOCATIONS))
            for user_id in USERS
        ],
        "auction_categories": [
            (_random_item_id(rng), choice(CATEGORIES)) for _ in range(600)
        ],
        "auction_bids": [
            (
                _random_item_id(rng),
                _random_user_id(rng),
                choice(AMOUNTS),
                _random_timestamp(rng),
            )
            for _ in range(400)
        ],
    }


def _generate_history_tables(rng: Random) -> dict[str, list]:
    choice = rng.choice
    review_dates = [None, date(2001, 11, 12), date(2001, 12, 19)]
    return {
        "past_auctions": [
            (
                item_id,
                _random_user_id(rng),
                choice(AMOUNTS),
                _random_timestamp(rng),
                _random_timestamp(rng),
            )
            for item_id in range(1, 44)
        ],
        "past_bids": [
            (
                _random_item_id(rng),
                _random_user_id(rng),
                choice(AMOUNTS),
                _random_timestamp(rng),
            )
            for _ in range(400)
        ],
        "bidder_reviews": [
            (
                review_id,
                _random_user_id(rng),
                choice(review_dates),
                choice([None, True, False]),
            )
            for review_id in range(60)
        ],
    }


def _generate_attempts_and_ticks(rng: Random) -> tuple[list, list]:
    attempts = []
    ticks = []
    clock = CLOCK_START
    seq = -50
    for step in range(2400):
        seq += rng.choice([1, 1, 7, 10**9])
        if rng.random() < 0.25:
            tick = clock + timedelta(minutes=rng.choice([-10, 0, 1, 1, 1, 10, 10, 30]))
            ticks.append((seq, rng.choice([None, *[tick] * 15])))
            clock = max(clock, ticks[-1][1] or clock)
            continue
        offset_seconds = rng.choice([-3600, -600, -600.000001, -0.5, 60])
        bid_time = rng.choice(
            [None, *[clock + timedelta(seconds=offset_seconds)] * 4, *[clock] * 25]
        )
        outlier_amount = rng.choice(AMOUNTS[:8])
        rising_amount = step // 15 + rng.randint(0, 9)
        amount = rng.choice([outlier_amount, *[rising_amount] * 6])
        attempts.append(
            (seq, _random_item_id(rng), _random_user_id(rng), bid_time, amount)
        )
    attempts.append((seq + 1, 9, "ann", DST_GAP_TIME, "9999999999999999.99"))
    return attempts, ticks


def _generate_listing(rng: Random) -> dict:
    choice = rng.choice

    def sample_fields(**fields) -> dict:
        return {name: value for name, value in fields.items() if rng.random() < 0.93}

    def generate_bid() -> dict | None:
        bidder = sample_fields(
            UserID=_random_user_id(rng),
            Rating=choice(NUMBER_STRINGS),
            Location=choice(LOCATIONS),
            Country=choice(LOCATIONS),
        )
        bid = sample_fields(
            Bidder=bidder, Time=choice(TIMESTAMP_STRINGS), Amount=choice(DOLLAR_STRINGS)
        )
        return choice([None, {"Bid": None}, {"Bid": {}}, *[{"Bid": bid}] * 12])

    return sample_fields(
        ItemID=choice(
            [
                choice(NUMBER_STRINGS),
                "9223372036854775808",
                *[str(_random_item_id(rng))] * 9,
            ]
        ),
        Name=choice(TEXTS),
        Category=choice([None, rng.choices(CATEGORIES, k=rng.randint(0, 5))]),
        Currently=choice(DOLLAR_STRINGS),
        Buy_Price=choice(DOLLAR_STRINGS),
        First_Bid=choice(DOLLAR_STRINGS),
        Number_of_Bids=choice(NUMBER_STRINGS),
        Bids=choice([None, *[[generate_bid() for _ in range(rng.randint(0, 6))]] * 3]),
        Location=choice(LOCATIONS),
        Country=choice(LOCATIONS),
        Started=choice(TIMESTAMP_STRINGS),
        Ends=choice(TIMESTAMP_STRINGS),
        Seller=choice(
            [
                None,
                *[
                    sample_fields(
                        UserID=_random_user_id(rng), Rating=choice(NUMBER_STRINGS)
                    )
                ]
                * 9,
            ]
        ),
        Description=choice(TEXTS),
        Shipping={"Items": [1, 2]},
    )


def _generate_files(rng: Random) -> list:
    def generate_body() -> str:
        num_items = rng.randint(1, 9)
        items = [
            rng.choice([None, *[_generate_listing(rng)] * 20]) for _ in range(num_items)
        ]
        json_options = {
            "indent": rng.choice([None, 1]),
            "ensure_ascii": rng.random() < 0.5,
        }
        return json.dumps({"Items": items}, **json_options)

    edge_case_names = [
        "_a.json",
        ".b.json",
        "..json",
        "c d+%41.json",
        "e/f:[g]*.json",
        "é.json",
    ]
    edge_case_names += [".json", "h.JSON", "i.json.tmp", "j", ""]
    base_body = generate_body()
    # Deliberately malformed bodies: truncated, with trailing content, or with the wrong schema.
    malformed = [
        "",
        " ",
        "null",
        "{}",
        '{"Items": null}',
        '{"Items": "x"}',
        "{'Items': []}",
    ]
    malformed += [
        base_body[:-1],
        base_body[:200],
        base_body + "x",
        base_body * 2,
        f"[{base_body}]",
    ]
    bodies = [
        *malformed,
        '{"Items": []}',
        base_body,
        f" {base_body}\n",
        *(generate_body() for _ in range(25)),
    ]
    part_files = [(f"part-{index}.json", body) for index, body in enumerate(bodies)]
    return part_files + [(name, generate_body()) for name in edge_case_names]


def _generate_staging_records(rng: Random) -> list:
    choice = rng.choice

    def format_text(value: str | None) -> str:
        quoted = "" if value is None else '"' + value.replace('"', '""') + '"'
        return choice([quoted, quoted, value]) if value and value.isalnum() else quoted

    def generate_fields(entity: str, dialect: str) -> list[str]:
        item_id = choice(
            ["x", "01", '"2"', "77", *[str(_random_item_id(rng) or "")] * 9]
        )
        amounts = ["", "None", "-999", "-999.00", '"-999"', "-999.001"]
        amounts += ["1.005", "10", "10.0", ".5", "-"]
        times = [
            "",
            "2001-12-07 18:04:59",
            '"2001-12-07 18:04:59"',
            '"2001-12-08 00:00:00"',
        ]
        times += ['"2002-04-07 02:30:00"', '"2001-02-29 00:00:00"']
        times += ['"2001-12-07"', "2001-1-1 1:1:1"]
        number = choice(["", "0", "7", "-1", "n/a", "2147483648"])
        user_id = format_text(_random_user_id(rng))
        if entity == "item":
            prices = rng.choices(amounts, k=3)
            period = rng.choices(times, k=2)
            return [
                item_id,
                format_text(choice(TEXTS)),
                *prices,
                number,
                *period,
                user_id,
                format_text(choice(TEXTS)),
            ]
        if entity == "category":
            return [item_id, format_text(choice(CATEGORIES))]
        if entity == "bid":
            time_and_amount = [choice(times), choice(amounts)]
            return [
                item_id,
                choice([user_id, user_id, "ghost"]),
                *(time_and_amount if dialect == "v1" else time_and_amount[::-1]),
            ]
        location_fields = [
            format_text(choice(LOCATIONS)),
            format_text(choice(LOCATIONS)),
        ]
        return (
            [user_id, *location_fields, number]
            if dialect == "v1"
            else [user_id, number, *location_fields]
        )

    records = []
    for record_id in range(1, 1500, 2):
        dialect = choice(["v1", "v2"])
        entity = choice(["item", "category", "bid", "bid", "bid", "user"])
        fields = generate_fields(entity, dialect)
        # Deliberately corrupt records: wrong field count, stray quotes or an unquoted line break.
        corrupt_variants = [fields[:-1], [*fields, "x"], [""]]
        corrupt_variants += [
            [*fields[:-1], last_field] for last_field in ('"7" x"', '"x', "x\n")
        ]
        records.append(
            (
                record_id,
                dialect,
                entity,
                "|".join(choice([choice(corrupt_variants), *[fields] * 9])),
            )
        )
        if rng.random() < 0.15:
            records.append((record_id + 1, *choice(records)[1:]))
    return records


def _generate_retail_tables(rng: Random) -> dict[str, list]:
    fridays = [date(2010, 1, 1) + timedelta(weeks=week) for week in range(161)]
    sales, store_weeks = [], []
    for store in range(1, 9):
        for dept in {1, *rng.sample(range(2, 15), 4)}:
            missing_rate = rng.choice([0.02, 0.02, 0.02, 0.6])
            for friday in fridays:
                if rng.random() >= missing_rate:
                    amount = rng.choice(
                        [None, 0, -5, *[rng.randint(1, 40 * dept) / 4] * 9]
                    )
                    sale_date = friday + timedelta(days=rng.choice([*[0] * 30, 1, -3]))
                    sales += [(store, dept, sale_date, amount)] * (
                        4 if store == 1 else 1
                    )
        for friday in fridays:
            features = [rng.randint(15, 40), rng.choice([3, 3.5, 3 + store % 2])]
            features += [200 + rng.random(), rng.choice([5, 10, 9 + store % 3])]
            features = [None if rng.random() < 0.05 else value for value in features]
            store_weeks += [(store, friday, *features)] * rng.choice([0, 1, 1, 1, 1, 2])
    sales += [(9, 1, fridays[5], 7), (9, 2, fridays[5], -7), (10, 20, fridays[5], None)]
    store_attributes = [
        ("A", 100),
        ("A", 100),
        ("B", 0),
        ("B", 70),
        ("C", None),
        (None, 30),
        ("a", 30),
    ]
    return {
        "weekly_sales": sales,
        "store_weeks": store_weeks,
        "stores": [
            (store, *attributes) for store, attributes in enumerate(store_attributes, 1)
        ]
        + [(10, "D", 5)],
        "holidays": [
            (friday, None if week == 9 else week % 13 == 5)
            for week, friday in enumerate(fridays)
            if week not in (0, 40, 160)
        ],
    }
