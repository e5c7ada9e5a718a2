"""Test all three-bid sequences against each initial auction state and combination of price rules.

Bids within these sequences have distinct timestamps and users. Longer random sequences cover
frequent collisions on both.
"""

import random
from datetime import timedelta
from itertools import combinations, product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gavelmart import schemas
from gavelmart.plans.bidding.admission import (
    Rules,
    StoredTables,
    evaluate_attempts,
    find_first_rejections,
)
from gavelmart.plans.bidding.clock import CLOCK_START
from gavelmart.sources.tables import load_table, load_tables
from tests import by_hand
from tests.support import to_arrow_table, assert_same_rows, collect_rows

PRICE_RULES = ("min_amount", "buy_price_closes", "count_bids", "set_price")
DISABLED_RULE_COMBINATIONS = [
    off
    for size in range(len(PRICE_RULES) + 1)
    for off in combinations(PRICE_RULES, size)
]
USERS = ("a", "b", "c")


@pytest.fixture(scope="module")
def runs_dir(tmp_path_factory) -> str:
    amount_sequences = product([5, 10, 20, 30], repeat=len(USERS))
    cases = product([None, 10, 20], [None, 20], [None, -1, 0, 2], amount_sequences)
    auctions, attempts = [], []
    for item_id, (price, buy_price, bid_count, amounts) in enumerate(cases):
        auctions.append((item_id, "", price, price, buy_price, bid_count))
        for user_id, amount in zip(USERS, amounts):
            seq = len(attempts)
            attempts.append(
                (seq, item_id, user_id, CLOCK_START + timedelta(seconds=seq), amount)
            )
    rng = random.Random(0)
    for item_id, (_, *initial_state) in enumerate(auctions[::8], start=len(auctions)):
        auctions.append((item_id, *initial_state))
        for step in range(40):
            bid_time = CLOCK_START + timedelta(seconds=step // 2 + rng.randrange(3))
            user_id, amount = rng.choice(
                USERS[: 1 + item_id % 3]
            ), step + rng.randrange(6)
            attempts.append((len(attempts), item_id, user_id, bid_time, amount))
    tables = {
        "auctions": auctions,
        "bid_attempts": attempts,
        "auction_users": [(user_id,) for user_id in USERS],
        "auction_bids": [],
        "clock_ticks": [],
    }
    return written(tmp_path_factory.mktemp("runs"), tables)


@pytest.fixture(scope="module")
def rivals_dir(tmp_path_factory) -> str:
    """Generate on-time bids that often share a timestamp, plus conflicting stored bids."""
    rng = random.Random(1)
    timestamps = [CLOCK_START + timedelta(seconds=n) for n in range(1, 25)]
    states = list(product([None, 2, 9], [None, 3, 9, 20], [None, -2, -1, 0, 2])) * 4
    auctions = [(item_id, "", state[0], *state) for item_id, state in enumerate(states)]
    stored_bids = [
        (item_id, rng.choice(USERS), rng.randrange(25), rng.choice([None, *timestamps]))
        for item_id in rng.choices(range(len(auctions)), k=500)
    ]
    attempts, ticks = [], []
    for step, timestamp in enumerate(timestamps):
        ticks.append((len(attempts) + len(ticks), timestamp))
        for item_id in rng.choices(range(len(auctions)), k=2 * len(auctions)):
            amount = step + rng.randrange(3 + item_id % 7 * 3)
            attempts.append(
                (
                    len(attempts) + len(ticks),
                    item_id,
                    rng.choice(USERS),
                    timestamp,
                    amount,
                )
            )
    tables = {
        "auctions": auctions,
        "bid_attempts": attempts,
        "auction_users": [(user_id,) for user_id in USERS],
        "auction_bids": stored_bids,
        "clock_ticks": ticks,
    }
    return written(tmp_path_factory.mktemp("rivals"), tables)


def written(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            to_arrow_table(schemas.TABLE_SCHEMAS[name], rows),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "off", [("clock_match", *off) for off in DISABLED_RULE_COMBINATIONS], ids="-".join
)
def test_verdicts_and_first_rejections_match_reference(spark, runs_dir, off):
    attempts_df = load_table(spark, runs_dir, "bid_attempts")
    args = attempts_df, None, StoredTables.load(spark, runs_dir), Rules.without(off)
    expected = by_hand.admit(runs_dir, off)
    verdicts_df = evaluate_attempts(*args).fillna("accepted", "reason")
    assert_same_rows(
        verdicts_df.select("seq", "reason", "price_after", "bids_after"), expected
    )

    first_rejections = {}
    item_id_by_seq = dict(collect_rows(attempts_df, "seq", "item_id"))
    for seq, verdict, *_ in expected:
        if verdict != "accepted":
            first_rejections.setdefault(item_id_by_seq[seq], (seq, verdict))
    rejections_df = find_first_rejections(*args).select("failed_seq", "reason")
    assert_same_rows(rejections_df, list(first_rejections.values()))


@pytest.mark.parametrize("in_segments", [False, True])
def test_verdicts_for_same_timestamp_bids_match_reference(
    spark, rivals_dir, request, in_segments
):
    if in_segments:
        request.getfixturevalue("splitting")
    expected = by_hand.admit(rivals_dir)
    assert {row[1] for row in expected} == {
        "accepted",
        "closed",
        "too_low",
        "dup_time",
        "dup_key",
    }
    input_dfs = load_tables(spark, rivals_dir, "bid_attempts", "clock_ticks")
    verdicts_df = evaluate_attempts(
        *input_dfs, StoredTables.load(spark, rivals_dir)
    ).fillna("accepted", "reason")
    assert_same_rows(
        verdicts_df.select("seq", "reason", "price_after", "bids_after"), expected
    )
