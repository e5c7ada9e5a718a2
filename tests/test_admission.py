"""Tests that bid admission matches a sequential reference implementation."""

from collections import Counter, defaultdict
from dataclasses import fields
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit

from gavelmart import schemas
from gavelmart.operators import bid_rounds, bid_walk
from gavelmart.plans.bidding import admission, clock, jobs, queries, rule_changes
from gavelmart.plans.bidding.admission import Rules, StoredTables
from gavelmart.plans.bidding.clock import CLOCK_START
from gavelmart.sources.tables import load_tables
from gavelmart.sources.warehouse import Warehouse
from tests import by_hand
from tests.stopping import Stopped, stopping_before_publishing
from tests.support import assert_same_rows, collect_rows, read_table_rows, table

REPLAY_DISABLED_RULES = ["clock_match", "min_amount", "no_self_bid"]


def run_admission(spark, data_dir, disabled_rules):
    attempts, ticks = load_tables(spark, data_dir, "bid_attempts", "clock_ticks")
    stored = StoredTables.load(spark, data_dir)
    evaluated = admission.evaluate_attempts(
        attempts, ticks, stored, Rules.without(disabled_rules)
    )
    return evaluated.fillna("accepted", "reason").select(
        "seq", "reason", "price_after", "bids_after"
    )


@pytest.fixture
def walked(monkeypatch) -> list[int]:
    """Record the `seq` of every attempt passed to the Python fallback, `bid_walk.walk`."""
    recorded_seqs = []

    def walk_spy(df, *args):
        recorded_seqs.extend(seq for (seq,) in collect_rows(df, "seq"))
        return bid_walk.walk(df, *args)

    monkeypatch.setattr(bid_rounds, "walk", walk_spy)
    return recorded_seqs


def test_rule_boundary_conditions(spark, folder):
    cases = [
        (1, "u1", "18 23:59:59", 10, "before_start"),
        (1, "u1", "19 00:00:00", 9.99, "too_low"),
        (1, "u1", "19 00:00:00", 10, "accepted"),
        (1, "u2", "19 00:00:00", 40, "dup_time"),
        (1, "u2", "19 01:00:00", 10, "too_low"),
        (1, "s", "19 02:00:00", 30, "self_bid"),
        (1, "u9", "19 03:00:00", 30, "unknown_user"),
        (1, "u2", "19 04:00:00", 20, "accepted"),
        (1, "u2", "19 05:00:00", 33, "dup_key"),
        (1, "u1", "20 00:00:00", 50, "accepted"),
        (1, "u2", "20 01:00:00", 60, "closed"),
        (2, "u1", "20 02:00:00", 55, "accepted"),
        (2, "u2", "21 00:00:00", 60, "accepted"),
        (2, "u1", "21 00:00:01", 70, "after_end"),
        (9, "u9", "21 00:00:02", 70, "unknown_item"),
        (9, None, "21 00:00:02", 70, "malformed"),
    ]
    attempts = [
        (seq, item, user, f"2001-12-{time}", amount)
        for seq, (item, user, time, amount, _) in enumerate(cases)
    ]
    auctions = [
        (item, "", 10, 10, 50, 0, "2001-12-19", "2001-12-21", "s") for item in (1, 2)
    ]
    stored = StoredTables(
        auctions=table(spark, schemas.AUCTIONS, auctions),
        users=table(spark, schemas.AUCTION_USERS, [("s",), ("u1",), ("u2",)]),
        bids=table(spark, schemas.AUCTION_BIDS, [(1, "u2", 33, None)]),
    )
    incoming = table(spark, schemas.BID_ATTEMPTS, attempts)
    verdicts = jobs.admit_bids(incoming, None, stored, folder, Rules(clock_match=False))

    assert [row[1] for row in sorted(collect_rows(verdicts))] == [
        case[-1] for case in cases
    ]
    published = Warehouse(spark, folder)
    assert_same_rows(
        admission.standings(published.read("accepted_bids")), [(1, 50, 3), (2, 60, 2)]
    )
    assert published.read("refused_attempts").count() == 11


def test_clock_only_moves_forward(spark):
    times = [CLOCK_START + timedelta(seconds=offset) for offset in (0, 5, 3, 5, 6)]
    ticks = table(spark, schemas.CLOCK_TICKS, [*enumerate(times), (9, None)])
    result = sorted(collect_rows(clock.advance_clock(ticks), "seq", "accepted"))
    assert [accepted for _, accepted in result] == [
        False,
        True,
        False,
        False,
        True,
        False,
    ]
    assert collect_rows(clock.final_clock(ticks)) == [(times[-1],)]
    assert collect_rows(
        clock.final_clock(ticks.where("seq < 3"), forward_only=False)
    ) == [(times[2],)]


def test_clock_time_excludes_tick_with_same_seq(spark):
    tick_time = CLOCK_START + timedelta(hours=1)
    events = table(spark, schemas.BID_ATTEMPTS, [(5,), (6,)])
    timestamped = clock.with_clock_time(
        events, table(spark, schemas.CLOCK_TICKS, [(5, tick_time)])
    )
    assert_same_rows(
        timestamped.select("seq", "clock_time"), [(5, CLOCK_START), (6, tick_time)]
    )


def test_all_rules(spark, data_dir):
    assert_same_rows(queries.admit_bids(spark, data_dir), by_hand.admit(data_dir))


def test_replay_with_rules_disabled(spark, data_dir):
    verdicts = queries.admit_bids_with_rules(spark, data_dir)
    assert_same_rows(verdicts, by_hand.admit(data_dir, REPLAY_DISABLED_RULES))


def test_dirty_dataset_covers_every_verdict(rough_dir):
    assert len({verdict[1] for verdict in by_hand.admit(rough_dir)}) == 12


@pytest.mark.parametrize("rule", [rule.name for rule in fields(Rules)])
def test_each_rule_can_be_disabled_individually(spark, rough_dir, rule):
    expected = by_hand.admit(rough_dir, [rule])
    assert expected != by_hand.admit(rough_dir)
    assert_same_rows(run_admission(spark, rough_dir, [rule]), expected)


@pytest.mark.parametrize(
    "off",
    [
        [],
        REPLAY_DISABLED_RULES,
        ["clock_match"],
        ["count_bids"],
        ["set_price", "buy_price_closes"],
    ],
    ids=str,
)
def test_splitting_hot_auctions_preserves_verdicts(spark, rough_dir, splitting, off):
    assert_same_rows(
        run_admission(spark, rough_dir, off), by_hand.admit(rough_dir, off)
    )


def test_unknown_rules_and_missing_ticks_are_rejected(spark, rough_dir):
    with pytest.raises(ValueError, match="dup_key"):
        Rules.without(["min_amount", "dup_key"])
    attempts = table(spark, schemas.BID_ATTEMPTS, [])
    with pytest.raises(ValueError, match="ticks"):
        admission.evaluate_attempts(attempts, None, StoredTables.load(spark, rough_dir))


def test_single_rejection_rolls_back_auction_transaction(spark, data_dir, folder):
    initial_states = {
        row[0]: (row[2], row[5]) for row in read_table_rows(data_dir, "auctions")
    }
    expected = []
    for item, verdicts in by_hand.verdicts_by_auction(data_dir).items():
        failure = next(
            (verdict[:2] for verdict in verdicts if verdict[1] != "accepted"), None
        )
        state = initial_states.get(item, (None, None)) if failure else verdicts[-1][2:]
        if item is not None:
            expected.append(
                (item, len(verdicts), not failure, *(failure or (None, None)), *state)
            )

    attempts, ticks = load_tables(spark, data_dir, "bid_attempts", "clock_ticks")
    result = jobs.admit_atomically(
        attempts, ticks, StoredTables.load(spark, data_dir), folder
    )

    assert_same_rows(result, expected)
    committed = [row for row in expected if row[2]]
    published = Warehouse(spark, folder)
    assert_same_rows(
        published.read("auction_updates"), [(row[0], *row[5:]) for row in committed]
    )
    bid_counts = published.read("committed_bids").groupBy("item_id").count()
    assert_same_rows(bid_counts, [row[:2] for row in committed])


def test_daily_verdict_aggregates_match_reference(spark, rough_dir):
    attempts_by_seq = {
        attempt[0]: attempt for attempt in read_table_rows(rough_dir, "bid_attempts")
    }
    users_by_group = defaultdict(list)
    daily_counts = Counter()
    for seq, verdict, *_ in by_hand.admit(rough_dir):
        _, _, user, time, _ = attempts_by_seq[seq]
        users_by_group[time and time.date(), verdict].append(user)
        daily_counts[time and time.date()] += 1
    expected = [
        (day, verdict, len(ids), len(set(ids) - {None}), len(ids) / daily_counts[day])
        for (day, verdict), ids in users_by_group.items()
    ]
    assert_same_rows(queries.daily_verdicts(spark, rough_dir), expected)


def test_rule_change_impact_counts_verdict_transitions(spark, rough_dir):
    disabled_rules = ["forward_only_clock", "buy_price_closes"]
    pairs = zip(by_hand.admit(rough_dir), by_hand.admit(rough_dir, disabled_rules))
    transitions = Counter((old[1], new[1]) for old, new in pairs if old[1] != new[1])
    expected = [(*transition, count) for transition, count in transitions.items()]
    assert_same_rows(queries.rule_change_impact(spark, rough_dir), expected)


def test_incremental_batches_match_single_admission_run(spark, sample_dir):
    summary = queries.apply_admitted_bids(spark, sample_dir)
    assert_same_rows(summary, by_hand.summarize_bidding(sample_dir))


def test_batch_is_applied_exactly_once_despite_interruptions(
    spark, rough_dir, folder, monkeypatch
):
    attempts, ticks = load_tables(spark, rough_dir, "bid_attempts", "clock_ticks")
    StoredTables.load(spark, rough_dir).copy_to(folder)
    in_first_batch = col("seq") < 10**11

    def apply_filtered_batch(predicate):
        database = Warehouse(spark, folder)
        return jobs.apply_batch(
            database, attempts.where(predicate), ticks.where(predicate)
        )

    assert apply_filtered_batch(in_first_batch)
    with stopping_before_publishing(monkeypatch), pytest.raises(Stopped):
        apply_filtered_batch(~in_first_batch)
    assert not apply_filtered_batch(in_first_batch)
    assert apply_filtered_batch(lit(True))
    with pytest.raises(ValueError, match="order"):
        out_of_order = table(spark, schemas.BID_ATTEMPTS, [(-1000,)])
        jobs.apply_batch(Warehouse(spark, folder), out_of_order, ticks)
    with pytest.raises(ValueError, match="order"):
        out_of_order = table(spark, schemas.CLOCK_TICKS, [(-1000,)])
        jobs.apply_batch(Warehouse(spark, folder), attempts, out_of_order)
    summary = jobs.bidding_summary(Warehouse(spark, folder))
    assert_same_rows(summary, by_hand.summarize_bidding(rough_dir))


def get_rejection_reasons(
    spark, offers: list[tuple], disabled_rules: list[str]
) -> list[str | None]:
    """Return the rejection reason for each (item, user, minute, amount) offer.

    Accepted offers yield None. Both test auctions start at a price of 10.
    """
    attempts = [
        (seq, item, user, CLOCK_START + timedelta(minutes=minute), amount)
        for seq, (item, user, minute, amount) in enumerate(offers)
    ]
    stored = StoredTables(
        auctions=table(
            spark, schemas.AUCTIONS, [(item, "", 10, 10, None, 0) for item in (1, 2)]
        ),
        users=table(spark, schemas.AUCTION_USERS, [("u",)]),
        bids=table(spark, schemas.AUCTION_BIDS, [(2, "u", 7, "2001-12-01")]),
    )
    incoming = table(spark, schemas.BID_ATTEMPTS, attempts)
    evaluated = admission.evaluate_attempts(
        incoming, None, stored, Rules.without(disabled_rules)
    )
    return [reason for _, reason in sorted(collect_rows(evaluated, "seq", "reason"))]


def test_single_conflict_is_resolved_without_python_fallback(spark, walked):
    offers = [(1, "u", 1, 11), (1, "u", 1, 5), (1, "u", 2, 12)]
    offers += [
        (2, "u", 1, 11),
        (2, "u", 1, 30),
        (2, "stranger", 2, 12),
        (2, "u", 3, 13),
    ]
    reasons = get_rejection_reasons(spark, offers, ["clock_match"])
    assert reasons == [None, "too_low", None, None, "dup_time", "unknown_user", None]
    assert not walked


def test_only_tail_of_long_conflict_chain_uses_python_fallback(spark, walked):
    conflict_chain = [(1, "u", i // 2, 11 + (i + 1) // 2) for i in range(12)]
    reasons = get_rejection_reasons(
        spark,
        [*conflict_chain, (1, "u", 50, 99), (1, "u", 51, 99)],
        REPLAY_DISABLED_RULES,
    )
    assert reasons == [*[None, "dup_time"] * 6, None, "dup_key"]
    assert sorted(walked) == list(range(4, 12))


@pytest.mark.parametrize("off", [[], REPLAY_DISABLED_RULES], ids=str)
def test_under_one_percent_of_attempts_use_python_fallback(
    spark, larger_dir, walked, off
):
    expected = by_hand.admit(larger_dir, off)
    assert_same_rows(run_admission(spark, larger_dir, off), expected)
    assert len(walked) < len(expected) / 100


@pytest.mark.parametrize(
    "off", [REPLAY_DISABLED_RULES, ["clock_match", "set_price", "count_bids"]], ids=str
)
def test_first_rejections_with_disabled_rules_and_hot_key_splitting(
    spark, rough_dir, splitting, off
):
    attempts = load_tables(spark, rough_dir, "bid_attempts")[0]
    item_by_seq = dict(collect_rows(attempts, "seq", "item_id"))
    expected = {}
    for seq, verdict, *_ in by_hand.admit(rough_dir, off):
        if verdict != "accepted" and item_by_seq[seq] is not None:
            expected.setdefault(item_by_seq[seq], (item_by_seq[seq], seq, verdict))
    stored = StoredTables.load(spark, rough_dir)
    rejections = admission.find_first_rejections(
        attempts, None, stored, Rules.without(off)
    )
    assert_same_rows(rejections, expected.values())


def test_dropped_rules_persist_across_batches_and_restarts(
    spark, sample_dir, folder, monkeypatch
):
    def get_disabled_rules(day: date) -> list[str]:
        disabled_by_day = {
            21: ["count_bids"],
            22: ["count_bids"],
            23: ["forward_only_clock"],
        }
        return (
            []
            if day < date(2001, 12, 21)
            else [*disabled_by_day.get(day.day, []), "no_self_bid"]
        )

    feeds = load_tables(spark, sample_dir, "bid_attempts", "clock_ticks")
    database = StoredTables.load(spark, sample_dir).copy_to(folder)
    with stopping_before_publishing(monkeypatch, after=2), pytest.raises(Stopped):
        rule_changes.apply_daily_batches(database, *feeds, queries.PLANNED_RULE_CHANGES)
    database = Warehouse(spark, folder)
    rule_changes.apply_daily_batches(database, *feeds, queries.PLANNED_RULE_CHANGES)

    daily_verdicts = by_hand.admit_by_day(sample_dir, get_disabled_rules)
    expected = [
        (str(day), *verdict, get_disabled_rules(day))
        for day, *verdict in daily_verdicts
    ]
    assert_same_rows(rule_changes.verdicts_with_rules(database), expected)
    assert Rules.published(database).off == ["no_self_bid"]


def test_rule_can_be_added_twice_but_not_dropped_twice(spark, folder):
    database = Warehouse(spark, folder)
    rule_changes.update_rules(database, drop=["min_amount"], add=["set_price"])
    for invalid_kwargs in (
        {"drop": ["min_amount"]},
        {"drop": ["nothing"]},
        {"add": ["nothing"]},
    ):
        with pytest.raises(ValueError):
            rule_changes.update_rules(database, **invalid_kwargs)
    assert Rules.published(Warehouse(spark, folder)) == Rules(min_amount=False)
