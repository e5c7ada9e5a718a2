"""Tests that the binned inequality join matches a nested-loop join without its quadratic cost."""

import operator
import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit

from gavelmart import schemas
from gavelmart.operators import running
from gavelmart.operators.inequality_join import Inequality, aggregate_matches
from gavelmart.plans.auctions.rivalry import overlapping_auctions
from gavelmart.schemas import DATE, ID, INT, MONEY, build_struct
from tests.support import assert_same_rows, collect_rows, table, coerce_rows

COMPARISON_OPERATORS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}
LEFT_SCHEMA = build_struct(row=ID, shop=INT, size=ID, day=DATE)
RIGHT_SCHEMA = build_struct(row=ID, shop=INT, number=ID, since=DATE, price=MONEY)
AGGREGATES = {
    "matches": lambda: running.total(lit(1)),
    "cheapest": lambda: running.least(col("price")),
    "dearest": lambda: running.greatest(col("price")),
    "in_all": lambda: running.total(col("price")),
}


def random_rows(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    days = [date(2001, 1, 1) + timedelta(n) for n in range(9)]
    choices = (
        [1, 1, 1, 1, 2, 3, seed, None],
        [*range(12), -(2**63), 2**63 - 1, None],
        [*days, None],
    )
    return [
        (n, *map(rng.choice, choices), rng.choice([n, -n, None])) for n in range(count)
    ]


@pytest.mark.parametrize(
    ("first", "second", "is_split"),
    [("<=", ">=", False), (">", "<", False), (">=", ">", True)],
)
def test_aggregates_match_nested_loop_join(spark, request, first, second, is_split):
    if is_split:
        request.getfixturevalue("splitting")
    left = random_rows(4, 300)
    right = random_rows(5, 400)
    expected = []
    for left_id, shop, size, day in coerce_rows(LEFT_SCHEMA, left):
        prices = [
            price
            for right_id, *right_keys, price in coerce_rows(RIGHT_SCHEMA, right)
            if None not in (shop, size, day, *right_keys) and shop == right_keys[0]
            if COMPARISON_OPERATORS[first](right_keys[1], size)
            and COMPARISON_OPERATORS[second](right_keys[2], day)
            if not (is_split and right_id == left_id)
        ]
        non_null_prices = [price for price in prices if price is not None]
        min_max = min(non_null_prices, default=None), max(non_null_prices, default=None)
        expected.append(
            (left_id, shop, size, day, len(prices), *min_max, sum(non_null_prices))
        )
    input_dfs = table(spark, LEFT_SCHEMA, left), table(spark, RIGHT_SCHEMA, right)
    conditions = Inequality("number", first, "size"), Inequality("since", second, "day")
    aggregates = {
        name: build_aggregate() for name, build_aggregate in AGGREGATES.items()
    }
    joined = aggregate_matches(
        *input_dfs, "shop", conditions, aggregates, "row", is_split
    )
    assert_same_rows(joined, expected)


def test_overlap_includes_endpoints_and_excludes_self_matches(spark):
    auction_specs = {
        1: (1, 3, 5),
        2: (3, 4, 9),
        3: (3, 4, None),
        4: (5, 6, 1),
        5: (4, 4, 0),
    }
    rows = [
        dict(
            item_id=n,
            started=f"2001-01-0{start}",
            ends=f"2001-01-0{end}",
            first_bid=bid,
            seller_id="s",
        )
        for n, (start, end, bid) in auction_specs.items()
    ]
    rows += [
        dict(rows[0], item_id=6, seller_id="S"),
        dict(rows[0], item_id=7, seller_id=None),
    ]
    result = overlapping_auctions(table(spark, schemas.AUCTIONS, rows)).drop(
        "seller_id"
    )
    assert_same_rows(
        result, [(1, 2, 9), (2, 2, 5), (3, 2, 5), (4, 0, None), (6, 0, None)]
    )


def test_hot_seller_with_all_auctions_overlapping_avoids_row_explosion(
    spark, monkeypatch
):
    count = 10_000
    input_row_counts = []
    with_earlier = running.with_earlier
    auctions = spark.range(count).selectExpr(
        "id AS item_id",
        "'s' AS seller_id",
        "id AS first_bid",
        "timestamp_ntz '2001-01-01' + make_dt_interval(0, 0, int(id)) AS started",
        "started + INTERVAL 30 DAYS AS ends",
    )

    def spy_with_earlier(df, *args):
        input_row_counts.append(df.count())
        return with_earlier(df, *args)

    monkeypatch.setattr(running, "with_earlier", spy_with_earlier)
    result_counts = (
        overlapping_auctions(auctions).groupBy("rivals", "lowest_rival_opening").count()
    )
    assert sorted(collect_rows(result_counts)) == [
        (count - 1, 0, count - 1),
        (count - 1, 1, 1),
    ]
    assert max(input_row_counts) < 40 * count


def test_rejects_unsupported_comparison_operator():
    with pytest.raises(ValueError, match="!="):
        Inequality("a", "!=", "b")
