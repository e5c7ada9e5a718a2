"""Integrity constraints for the auction tables, and audits that report violations."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, lit

from gavelmart.operators import constraints
from gavelmart.schemas import ENTITY_TABLES

PRIMARY_KEYS = {
    "item": ["item_id"],
    "category": ["item_id", "category"],
    "bid": ["item_id", "user_id", "amount"],
    "user": ["user_id"],
}


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key: `column` of the `child` entity references the primary key of `parent`."""

    name: str
    child: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("item_seller", "item", "seller_id", "user"),
    ForeignKey("category_item", "category", "item_id", "item"),
    ForeignKey("bid_item", "bid", "item_id", "item"),
    ForeignKey("bid_user", "bid", "user_id", "user"),
)


def ends_after_start() -> Column:
    """Return the check constraint on auction dates, which is null if either timestamp is null."""
    return col("ends") > col("started")


def audit_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return primary keys that are duplicated or contain nulls in the four entity `tables`."""
    violations = (
        constraints.primary_key_violations(
            tables[entity], PRIMARY_KEYS[entity]
        ).withColumn("entity", lit(entity))
        for entity in ENTITY_TABLES
    )
    columns = [
        "entity",
        "item_id",
        "category",
        "user_id",
        "amount",
        "row_count",
        "has_null",
    ]
    return _union_by_name(violations).select(columns)


def audit_unique_bid_times(bids: DataFrame) -> DataFrame:
    """Return duplicate bid timestamps per auction, with the number of distinct bidders."""
    bidder_count = count_distinct("user_id").alias("bidders")
    return constraints.unique_violations(bids, ["item_id", "bid_time"], bidder_count)


def audit_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return orphan rows, once per violated foreign key. `seller_id` is reported as `user_id`."""
    violations = []
    for fk in FOREIGN_KEYS:
        parent_keys = tables[fk.parent].select(PRIMARY_KEYS[fk.parent])
        orphans = constraints.orphans(tables[fk.child], fk.column, parent_keys)
        violations.append(
            orphans.withColumnRenamed("seller_id", "user_id").withColumn(
                "link", lit(fk.name)
            )
        )
    return _union_by_name(violations).select(
        "link", "item_id", "user_id", "category", "amount", "bid_time"
    )


def audit_auction_dates(auctions: DataFrame) -> DataFrame:
    """Return auctions that don't end strictly after they start."""
    violations = constraints.check_violations(auctions, ends_after_start())
    return violations.select("item_id", "started", "ends")


def _union_by_name(dfs) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
