"""Deciding and cleaning bids as they arrive. The streams must deliver their rows in `seq` order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_dt_interval
from pyspark.sql.streaming import StreamingQuery

from gavelmart.functions.nulls import all_present, null_as_false
from gavelmart.operators import running
from gavelmart.operators.keys import first_per_key
from gavelmart.operators.skew import lookup
from gavelmart.plans.bidding import admission, jobs, progress
from gavelmart.plans.bidding.admission import Rules, StoredTables
from gavelmart.schemas import (
    AUCTION_BIDS,
    BID_ATTEMPTS,
    ID,
    INT,
    MONEY,
    TEXT,
    TIME,
    build_struct,
)
from gavelmart.sources.keyed import KeyedTable
from gavelmart.sources.scratch import materialize
from gavelmart.sources.warehouse import Change, Warehouse
from gavelmart.streaming.runner import start_stream

RULES_WITHOUT_CLOCK = Rules(clock_match=False)
UNIQUE_BIDS = build_struct(
    item_id=ID, bid_time=TIME, seq=ID, user_id=TEXT, amount=MONEY
)

_AUCTION_STATE = build_struct(item_id=ID, currently=MONEY, number_of_bids=INT)
_BID_KEYS = build_struct(item_id=ID, bid_time=TIME)
_MIN_SEQ = -(2**63)


def admit_bids(
    attempts: DataFrame,
    stored: StoredTables,
    output_dir: str,
    rules: Rules = RULES_WITHOUT_CLOCK,
    every: str | None = None,
) -> StreamingQuery:
    """Append each attempt to `accepted_bids` or `refused_attempts`, as the batch job would.

    The `stored` tables stay as they are. Prices and counts that have moved are kept in `standings`,
    and the times and keys that are taken in `placed_bids`. Attempts that were decided before are
    skipped. The stream fails rather than decide one that later attempts have overtaken.
    """
    standings = KeyedTable("standings", ["item_id"])

    def step(batch: DataFrame, tables: Warehouse, change: Change) -> None:
        batch = progress.filter_unapplied(tables, batch, *admission.VERDICT_TABLES)
        progress.record_high_watermark(change, batch)
        current = StoredTables(
            auctions=_apply_auction_state(
                stored.auctions, standings.near(tables, batch, _AUCTION_STATE)
            ),
            users=stored.users,
            bids=tables.read("placed_bids", AUCTION_BIDS).unionByName(stored.bids),
        )
        decided = admission.evaluate_attempts(batch, None, current, rules)
        change.append("accepted_bids", decided, quarantine="refused_attempts")
        accepted = change.written("accepted_bids")
        change.append(
            "placed_bids", accepted.select(AUCTION_BIDS.names), by=_BID_KEYS.names
        )
        standings.upsert(change, admission.standings(accepted))

    return start_stream(attempts, output_dir, step, every)


def apply_feed(
    feed: DataFrame,
    output_dir: str,
    rules: Rules | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Apply each batch to the database in `output_dir`, as `apply_delivery` would.

    The clock decides verdicts that can't be taken back, so attempts and ticks must come through
    one ordered `feed`, in the layout of `with_ticks`.
    """

    def step(batch: DataFrame, database: Warehouse, change: Change) -> None:
        is_tick = col("is_tick")
        # Every look at a batch reads all of its rows and columns, and a delivery takes many.
        attempts = materialize(batch.where(~is_tick).select(BID_ATTEMPTS.names))
        ticks = materialize(batch.where(is_tick).select("seq", "tick_time"))
        attempts, ticks = jobs.filter_unapplied_events(database, attempts, ticks)
        jobs.write_batch(database, change, attempts, ticks, rules)

    return start_stream(feed, output_dir, step, every)


def unique_bids(
    attempts: DataFrame,
    output_dir: str,
    delay_minutes: int = 10,
    every: str | None = None,
) -> StreamingQuery:
    """Append to `unique_bids` the first attempt of each auction and instant, unless it is stale.

    An attempt is stale if it lies more than the delay before the latest time that its auction has
    seen. A watermark couldn't say that: it is one for all auctions and moves only between batches.
    `recent_instants` remembers just the instants that an attempt could still repeat.

    An attempt that is delivered again is skipped, as `seen_attempts` lists it. The stream fails on
    one that later attempts have overtaken, since what they left out can't be made good.
    """
    delay = make_dt_interval(mins=lit(delay_minutes))
    recent_instants = KeyedTable("recent_instants", ["item_id"])

    def step(batch: DataFrame, tables: Warehouse, change: Change) -> None:
        batch = progress.filter_unapplied(tables, batch, "seen_attempts")
        change.append("seen_attempts", batch.select("seq"), by=["seq"])
        progress.record_high_watermark(change, batch)
        timed = batch.select(BID_ATTEMPTS.names).where(all_present(*_BID_KEYS.names))
        remembered = recent_instants.near(tables, timed, _BID_KEYS)
        earlier = _filter_to_batch_auctions(remembered, timed).withColumn(
            "seq", lit(_MIN_SEQ)
        )
        all_seen = timed.unionByName(earlier, allowMissingColumns=True)
        firsts = first_per_key(all_seen, _BID_KEYS.names, col("seq"))
        latest = {"latest": running.greatest(col("bid_time"))}
        ordered = running.with_earlier(
            firsts, "item_id", ["seq", "bid_time"], latest, timed
        )
        stale = null_as_false(col("bid_time") < col("latest") - delay)
        fresh = ordered.where((col("seq") != _MIN_SEQ) & ~stale)
        change.append("unique_bids", fresh.select(UNIQUE_BIDS.names))

        kept = change.written("unique_bids").select(_BID_KEYS.names)
        instants = kept.union(_filter_to_batch_auctions(remembered, kept))
        newest = instants.groupBy("item_id").agg(F.max("bid_time").alias("latest"))
        recent = lookup(instants, newest, "item_id").where(~stale)
        recent_instants.upsert(change, recent.select(_BID_KEYS.names))

    return start_stream(attempts, output_dir, step, every)


def _apply_auction_state(auctions: DataFrame, standings: DataFrame) -> DataFrame:
    moved = standings.toDF("item_id", "new_price", "new_count")
    return auctions.join(moved, "item_id", "left").withColumns(
        {
            "currently": coalesce("new_price", "currently"),
            "number_of_bids": coalesce("new_count", "number_of_bids"),
        }
    )


def _filter_to_batch_auctions(instants: DataFrame, rows: DataFrame) -> DataFrame:
    return lookup(instants, rows.select("item_id").distinct(), "item_id", "left_semi")
