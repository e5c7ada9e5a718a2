"""Detection of auctions that overlap in time with other auctions from the same seller."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gavelmart.functions.nulls import all_present
from gavelmart.operators import running
from gavelmart.operators.inequality_join import Inequality, aggregate_matches

_OVERLAP_CONDITIONS = Inequality("started", "<=", "ends"), Inequality(
    "ends", ">=", "started"
)


def overlapping_auctions(auctions: DataFrame) -> DataFrame:
    """Return each auction's count of same-seller overlaps (`rivals`) and their lowest opening bid.

    Interval bounds are inclusive, since bids are allowed at both the start and end time. Auctions
    that have no seller or don't end after they start are excluded.
    """
    valid_auctions = auctions.where(
        all_present("seller_id") & (col("started") < col("ends"))
    )
    aggregates = {
        "rivals": running.total(lit(1)),
        "lowest_rival_opening": running.least(col("first_bid")),
    }
    matched = aggregate_matches(
        valid_auctions,
        valid_auctions,
        "seller_id",
        _OVERLAP_CONDITIONS,
        aggregates,
        "item_id",
        other_than_itself=True,
    )
    return matched.select("item_id", "seller_id", *aggregates)
