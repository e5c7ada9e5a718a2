"""Test the supervised shill-bidding model against held-out labels and hand-computed features."""

import math
import zlib
from datetime import date, datetime

import numpy as np
import pytest

from gavelmart import schemas
from gavelmart.plans.models import queries
from gavelmart.plans.models.reviewed_shills import (
    FEATURE_COLUMNS,
    build_top_seller_features,
    get_latest_labels,
    publish_review_scores,
)
from gavelmart.sources.tables import load_tables
from gavelmart.sources.warehouse import Warehouse
from tests.support import assert_same_rows, database, collect_rows, table

HISTORY_TABLES = "past_bids", "past_auctions", "bidder_reviews"


def test_held_out_shills_score_higher_than_non_shills(spark, larger_dir, folder):
    bids_df, auctions_df, reviews_df = load_tables(spark, larger_dir, *HISTORY_TABLES)
    labels = collect_rows(get_latest_labels(reviews_df))
    holdout_labels = {
        user_id: label
        for user_id, label in labels
        if zlib.crc32(user_id.encode()) % 3 == 0
    }
    train_reviews_df = reviews_df.where(~reviews_df.user_id.isin(*holdout_labels))
    rows = publish_review_scores(
        bids_df, auctions_df, train_reviews_df, folder
    ).collect()
    shill_scores, non_shill_scores = (
        np.array(
            [row.score for row in rows if holdout_labels.get(row.user_id) is label]
        )
        for label in (True, False)
    )
    assert (
        len(shill_scores) >= 10
        and np.mean(shill_scores[:, None] > non_shill_scores) > 0.9
    )

    model = Warehouse(spark, folder).read("shill_model").first()
    log_odds = model.intercept + sum(
        model[name] * rows[0][name] for name in FEATURE_COLUMNS
    )
    assert rows[0].score == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_uses_latest_non_null_label_per_user(spark):
    early_date = date(2001, 11, 12)
    late_date = date(2001, 12, 1)
    reviews = [
        (1, "a", late_date, False),
        (2, "a", early_date, True),
        (3, "a", None, True),
    ]
    reviews += [
        (4, "b", early_date, False),
        (5, "b", early_date, True),
        (6, "b", late_date, None),
    ]
    reviews += [(7, "c", late_date, None), (8, None, late_date, True)]
    labels_df = get_latest_labels(table(spark, schemas.BIDDER_REVIEWS, reviews))
    assert_same_rows(labels_df, [("a", False), ("b", True)])


def test_features_exclude_duplicates_self_bids_and_unknown_auctions(spark):
    start_time, early_time, end_time = (datetime(2001, 7, day) for day in (1, 2, 5))
    auctions = [
        (1, "s", 1, start_time, end_time),
        (2, "s", 1, end_time, start_time),
        (3, "t", 1, start_time, end_time),
    ]
    bids = [
        (1, "a", 5, early_time),
        (1, "a", 5, early_time),
        (1, "b", 10, end_time),
        (1, "s", 99, early_time),
    ]
    bids += [
        (2, "a", 8, early_time),
        (3, "a", 1, None),
        (4, "c", 1, early_time),
        (1, "d", None, early_time),
    ]
    features_df = build_top_seller_features(
        table(spark, schemas.AUCTION_BIDS, bids),
        table(spark, schemas.PAST_AUCTIONS, auctions),
    )
    expected = [
        ("a", "s", 3, 2, math.log(2), 2 / 3, 0.5, 0.75, 0.375, 0.75),
        ("b", "s", 1, 1, 0.0, 1.0, 1 / 3, 0.5, 1.0, 1.0),
    ]
    assert_same_rows(features_df, expected)


def test_scores_are_constant_without_positive_labels(spark, rough_dir, folder):
    bids_df, auctions_df, reviews_df = load_tables(spark, rough_dir, *HISTORY_TABLES)
    scores_df = publish_review_scores(
        bids_df, auctions_df, reviews_df.where("NOT is_shill"), folder
    )
    [(score,)] = set(collect_rows(scores_df, "score"))
    assert 0 < score < 0.5


def test_each_historical_bidder_gets_one_score(spark, rough_dir):
    expected_bidders = database(rough_dir).sql("""
        SELECT DISTINCT user_id FROM past_bids JOIN past_auctions USING (item_id)
        WHERE user_id <> seller_id AND amount IS NOT NULL
    """)
    scores_df = queries.learn_shills_from_reviews(spark, rough_dir)
    assert_same_rows(
        scores_df.where("score > 0 AND score < 1").select("user_id"),
        expected_bidders.fetchall(),
    )
