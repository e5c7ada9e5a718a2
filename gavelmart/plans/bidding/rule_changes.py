"""Enable and disable a database's stored bidding rules between batches."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest
from pyspark.sql.types import ArrayType

from gavelmart.functions.times import time_literal
from gavelmart.operators import running
from gavelmart.operators.skew import lookup
from gavelmart.plans.bidding.admission import Rules, read_verdicts
from gavelmart.plans.bidding.clock import CLOCK_START, union_with_ticks
from gavelmart.plans.bidding.jobs import apply_batch
from gavelmart.schemas import TEXT, build_struct
from gavelmart.sources.scratch import materialize
from gavelmart.sources.warehouse import Warehouse

_BATCH_SCHEMA = build_struct(delivery=TEXT, rules_off=ArrayType(TEXT))


@dataclass(frozen=True)
class RuleChange:
    """Rules to disable (`drop`) and enable (`add`) for batches on or after `day`."""

    day: date
    drop: Sequence[str] = ()
    add: Sequence[str] = ()


def update_rules(
    database: Warehouse,
    drop: Sequence[str] = (),
    add: Sequence[str] = (),
    name: str | None = None,
) -> None:
    """Update the stored rules for later batches, without recomputing past verdicts or counts.

    Adding an enabled rule is a no-op. An unknown rule, or dropping a disabled one, raises
    `ValueError`. `name` is an idempotency key: a named change is applied only once.
    """
    if name is not None and database.has_applied(name):
        return
    to_disable, to_enable = (set(Rules.without(names).off) for names in (drop, add))
    off = set(Rules.published(database).off)
    if to_disable & off:
        raise ValueError(f"the rules {sorted(to_disable & off)} are off already")
    with database.change(name) as change:
        change.replace(
            "rules",
            Rules.without((off | to_disable) - to_enable).as_table(database.spark),
        )


def apply_daily_batches(
    database: Warehouse,
    attempts: DataFrame,
    ticks: DataFrame,
    changes: Iterable[RuleChange] = (),
    start: datetime = CLOCK_START,
) -> None:
    """Apply a backlog as one batch per day, applying each rule change on its effective date.

    An event is assigned to the day of the latest preceding tick, or of `start`. A rerun resumes
    where an interrupted run stopped, without reapplying any bid or rule change.
    """
    aggregates = {"latest": running.greatest(col("tick_time"))}
    events = running.with_earlier(
        union_with_ticks(attempts, ticks), None, ["seq", "is_tick"], aggregates
    )
    with_day = events.withColumn(
        "day", greatest("latest", time_literal(start)).cast("date")
    )
    backlog = materialize(with_day.drop("latest"))
    pending = sorted(changes, key=lambda change: change.day)
    for (day,) in sorted(backlog.select("day").distinct().collect()):
        while pending and pending[0].day <= day:
            rule_change = pending.pop(0)
            update_rules(
                database, rule_change.drop, rule_change.add, name=repr(rule_change)
            )
        batch = backlog.where(col("day") == day)
        is_tick = col("is_tick")
        apply_batch(
            database, batch.where(~is_tick), batch.where(is_tick), name=str(day)
        )


def verdicts_with_rules(database: Warehouse) -> DataFrame:
    """Return each verdict with its batch (`delivery`) and the rules then disabled (`rules_off`)."""
    batches = database.read("deliveries", if_missing=_BATCH_SCHEMA)
    return lookup(read_verdicts(database, with_delivery=True), batches, "delivery")
