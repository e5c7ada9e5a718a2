"""Property-based tests for invariants that must hold for any input."""

import tempfile
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from gavelmart import schemas
from gavelmart.plans.ingest import staging
from gavelmart.sources.clustered import ClusteredTable, KeyRange
from tests.support import assert_same_rows, collect_rows, table

# Each example runs Spark jobs, so use a few examples with many rows each.
HYPOTHESIS_SETTINGS = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)

TEXT_STRATEGY = st.text(
    st.sampled_from('"|\n\r\\ \0\x85 ﻿') | st.characters(codec="utf-8")
)
MONEY_STRATEGY = st.decimals("-998", "9999999999999999.99", places=2)
TIME_STRATEGY = st.datetimes(datetime(1, 1, 1)).map(
    lambda timestamp: timestamp.replace(microsecond=0)
)
AUCTION_STRATEGY = st.tuples(
    st.integers(-(2**63), 2**63 - 1),
    *(
        st.none() | strategy
        for strategy in (
            TEXT_STRATEGY,
            MONEY_STRATEGY,
            MONEY_STRATEGY,
            MONEY_STRATEGY,
            st.integers(-9, 9),
            TIME_STRATEGY,
            TIME_STRATEGY,
            TEXT_STRATEGY,
            TEXT_STRATEGY,
        )
    ),
).filter(lambda auction: auction[-1] not in ("None", "empty"))


@HYPOTHESIS_SETTINGS
@given(
    auctions=st.lists(AUCTION_STRATEGY, min_size=25, max_size=40),
    dialect=st.sampled_from(["v1", "v2"]),
)
def test_export_import_round_trip_preserves_rows(spark, auctions, dialect):
    with tempfile.TemporaryDirectory() as temp_dir:
        staging.export_table(
            table(spark, schemas.AUCTIONS, auctions), "item", temp_dir, dialect
        )
        assert_same_rows(
            staging.import_table(spark, temp_dir, "item", dialect), auctions
        )


@HYPOTHESIS_SETTINGS
@given(keys=st.lists(TEXT_STRATEGY, min_size=30, max_size=60), data=st.data())
def test_range_scan_matches_filter(spark, keys, data):
    low, high = sorted(data.draw(st.sampled_from(keys)) for _ in range(2))
    key_range = KeyRange(
        data.draw(st.sampled_from([">", ">="])),
        low,
        data.draw(st.sampled_from(["<", "<="])),
        high,
    )
    exclusive_bounds = {
        bound
        for op, bound in ((key_range.low_op, low), (key_range.high_op, high))
        if "=" not in op
    }
    expected = sorted(
        (key,) for key in keys if low <= key <= high and key not in exclusive_bounds
    )
    users_df = table(spark, schemas.AUCTION_USERS, [(key,) for key in [*keys, None]])
    with tempfile.TemporaryDirectory() as temp_dir:
        clustered_table = ClusteredTable.build(users_df, temp_dir, "users", "user_id")
        assert (
            collect_rows(clustered_table.scan_in_order(key_range), "user_id")
            == expected
        )
