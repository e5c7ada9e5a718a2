"""Tests for the models against exact solutions, held-out data and synthetic cases."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from gavelmart import schemas
from gavelmart.plans.bidding.clock import CLOCK_START
from gavelmart.plans.models import (
    categories,
    forecast,
    prices,
    queries,
    regression,
    segments,
)
from gavelmart.plans.models.shills import publish_shill_scores
from gavelmart.plans.retail import reports
from gavelmart.sources.tables import load_table, load_tables
from gavelmart.sources.warehouse import Warehouse
from tests.support import assert_same_rows, database, collect_rows, table


def test_regression_matches_least_squares_on_joined_rows(spark, data_dir):
    joined = database(data_dir).sql("""
        FROM (SELECT dept, 1 AS one, temperature, fuelprice, cpi, unemploymentrate,
                     weeklysales::DOUBLE AS sold
              FROM weekly_sales JOIN store_weeks USING (store, weekdate))
        WHERE COLUMNS(*) IS NOT NULL
    """)
    expected = {}
    for dept, rows in joined.df().groupby("dept"):
        features = rows.to_numpy()[:, 1:-1]
        target = rows["sold"].to_numpy()
        coefs = np.linalg.lstsq(features, target)[0]
        if len(rows) >= 100:
            expected[dept] = [
                len(rows),
                *coefs,
                np.sqrt(np.mean((features @ coefs - target) ** 2)),
            ]
    fits = {
        dept: fit
        for dept, *fit in collect_rows(queries.sales_driver_regression(spark, data_dir))
    }
    assert fits.keys() == expected.keys() != set()
    for dept, fit in fits.items():
        assert fit == pytest.approx(expected[dept], rel=1e-7)


def test_rank_deficient_regression_returns_nulls(spark):
    weeks = [(n, date(2010, 1, 1) + timedelta(weeks=n)) for n in range(100)]
    constant_rows = [(1, week, n, 3.1, n % 7, n % 3) for n, week in weeks]
    collinear_rows = [
        (2, week, n, n % 5, 0.1 * n + 0.3 * (n % 5), n % 3) for n, week in weeks
    ]
    sales = [(store, store, week, n * n) for store in (1, 2) for n, week in weeks]
    fits = regression.fit_sales_regression(
        table(spark, schemas.WEEKLY_SALES, sales),
        table(spark, schemas.STORE_WEEKS, constant_rows + collinear_rows),
    )
    assert_same_rows(fits, [(dept, 100, *[None] * 6) for dept in (1, 2)])


def test_unmatched_outliers_do_not_affect_regression_or_correlations(spark, larger_dir):
    sales, weeks = load_tables(spark, larger_dir, "weekly_sales", "store_weeks")
    outlier_sale = table(
        spark, schemas.WEEKLY_SALES, [(-1, 2, "2010-01-01", "9999999999999999.99")]
    )
    outlier_week = table(
        spark, schemas.STORE_WEEKS, [(-2, "2010-01-01", 1e13, 1e12, 1e300, 1)]
    )
    with_outliers = sales.union(outlier_sale), weeks.union(outlier_week)
    assert_same_rows(
        regression.fit_sales_regression(*with_outliers),
        regression.fit_sales_regression(sales, weeks),
    )

    join_sql = "FROM weekly_sales JOIN store_weeks USING (store, weekdate)"
    joined = database(larger_dir).sql(join_sql).df()
    expected = [
        (label, float(np.corrcoef(joined[[column, "weeklysales"]].dropna().T)[0, 1]))
        for label, column in reports.CONDITION_COLUMNS.items()
    ]
    assert_same_rows(
        reports.sales_correlations(*with_outliers).drop("corr_sign"), expected
    )


def test_overflow_in_squared_features_returns_null_instead_of_nan(spark):
    weeks = [(n, date(2010, 1, 1) + timedelta(weeks=n)) for n in range(100)]
    sales = table(
        spark, schemas.WEEKLY_SALES, [(1, 1, week, n * n) for n, week in weeks]
    )
    feature_rows = [
        (1, week, 1e300 * n, 1.7e308 * (-1) ** n, n % 7, n % 3) for n, week in weeks
    ]
    conditions = table(spark, schemas.STORE_WEEKS, feature_rows)
    assert collect_rows(regression.fit_sales_regression(sales, conditions)) == [
        (1, 100, *[None] * 6)
    ]
    result = collect_rows(
        reports.sales_correlations(sales, conditions), "corr_sign", "correlation"
    )
    assert result[:2] == [("-", None)] * 2 and all(
        abs(value) < 1 for _, value in result[2:]
    )


def test_forecasts_outperform_recent_mean_baseline(spark, larger_dir, folder):
    sales, holidays = load_tables(spark, larger_dir, "weekly_sales", "holidays")
    forecasts = collect_rows(
        forecast.publish_forecasts(sales, holidays, folder, queries.SALES_CUTOFF)
    )
    totals_sql = "SELECT store, dept, weekdate, sum(weeklysales)::DOUBLE FROM weekly_sales GROUP BY ALL"
    actual = {
        row[:3]: row[3] for row in database(larger_dir).sql(totals_sql).fetchall()
    }
    eval_rows = [row for row in forecasts if actual.get(row[:3]) is not None]
    baseline_error, error = (
        sum(abs(row[i] - actual[row[:3]]) for row in eval_rows) for i in (3, 4)
    )

    assert error <= 0.6 * baseline_error
    assert_same_rows(
        Warehouse(spark, folder).read("errors"),
        [(len(eval_rows), error, baseline_error)],
    )


def test_forecasts_cover_active_series_without_data_leakage(spark, rough_dir):
    sales, holidays = load_tables(spark, rough_dir, "weekly_sales", "holidays")
    forecasts = queries.forecast_weekly_sales(spark, rough_dir)
    active_series = database(rough_dir).sql("""
        SELECT store, dept, sum(weeklysales)::DOUBLE / count(DISTINCT weekdate) FROM weekly_sales
        WHERE weeklysales IS NOT NULL AND weekdate BETWEEN '2012-09-29' AND '2012-10-26'
        GROUP BY ALL
    """)
    fridays = [date(2012, 11, 2) + timedelta(weeks=n) for n in range(13)]
    expected = [
        (*row[:2], friday, row[2])
        for row in active_series.fetchall()
        for friday in fridays
    ]
    assert_same_rows(forecasts.drop("forecast"), expected)
    assert np.isfinite(collect_rows(forecasts, "forecast")).all()
    history = sales.where(col("weekdate") <= queries.SALES_CUTOFF)
    assert_same_rows(
        forecast.forecast_sales(history, holidays, queries.SALES_CUTOFF, 13), forecasts
    )


@pytest.mark.parametrize("tables", ["sample_dir", "larger_dir", "rough_dir"])
def test_segments_have_low_inertia_and_assign_nearest_centroid(
    spark, request, tables, folder
):
    data_dir = request.getfixturevalue(tables)
    result = segments.segment_stores(
        load_table(spark, data_dir, "weekly_sales"), folder
    )
    segment_by_store = dict(collect_rows(result, "store", "segment"))
    totals_sql = "SELECT store, dept, sum(weeklysales)::DOUBLE AS sold FROM weekly_sales GROUP BY ALL"
    sales = (
        database(data_dir)
        .sql(totals_sql)
        .df()
        .pivot(index="store", columns="dept", values="sold")
    )
    sales = sales.fillna(0).loc[sales.sum(axis=1) > 0]
    assert sorted(segment_by_store) == list(sales.index) and set(
        segment_by_store.values()
    ) == {1, 2, 3, 4}

    profiles = sales.div(sales.sum(axis=1), axis=0)
    centroids = profiles.groupby(segment_by_store).mean()
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[
        np.arange(len(sales)), [segment_by_store[store] - 1 for store in sales.index]
    ]
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).all()
    assert (
        assigned_distances.sum()
        <= 0.75 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
    saved_centroids = Warehouse(spark, folder).read("segment_centres")
    assert_same_rows(
        saved_centroids, [(*key, share) for key, share in centroids.stack().items()]
    )


def test_segments_are_not_published_without_convergence(spark, folder):
    sales = spark.range(2000).selectExpr(
        "id DIV 10 AS store",
        "id % 10 AS dept",
        "1 + pmod(hash(id), 100) AS weeklysales",
    )
    with pytest.raises(RuntimeError, match="settle"):
        segments.segment_stores(sales, folder, restarts=1, max_iterations=1)
    assert not Warehouse(spark, folder).tables


def test_price_model_fits_one_effect_per_seller_at_high_cardinality(spark, folder):
    end_dates = ["2001-12-01"] * 6 + ["2001-12-15"]
    rows = [
        dict(
            item_id=7 * n + i,
            currently=2 + n % 50,
            number_of_bids=1,
            ends=end,
            seller_id=str(n),
        )
        for n in range(2000)
        for i, end in enumerate(end_dates)
    ]
    tables = table(spark, schemas.AUCTIONS, rows), table(
        spark, schemas.AUCTION_CATEGORIES, []
    )
    prices.publish_price_model(*tables, folder, queries.PRICE_SPLIT_TIME, CLOCK_START)
    warehouse = Warehouse(spark, folder)
    errors = warehouse.read("errors").first()
    assert warehouse.read("term_effects").count() == 2000
    assert errors.model_error < 0.2 * errors.baseline_error


def test_price_model_outperforms_median_and_reproduces_predictions_after_reload(
    spark, larger_dir, folder
):
    auctions, auction_categories = load_tables(
        spark, larger_dir, "auctions", "auction_categories"
    )
    holdout_period = queries.PRICE_SPLIT_TIME, CLOCK_START
    predictions = prices.publish_price_model(
        auctions, auction_categories, folder, *holdout_period
    )
    (median, holdout_count), *_ = database(larger_dir).sql("""
        SELECT median(currently::DOUBLE) FILTER (ends < '2001-12-10'),
               count(*) FILTER (ends >= '2001-12-10')
        FROM auctions WHERE number_of_bids > 0 AND currently > 0 AND ends < '2001-12-20 00:00:01'
    """).fetchall()
    log_actual, log_predicted = np.log(
        np.array(collect_rows(predictions), float)[:, 1:]
    ).T
    assert len(log_actual) == holdout_count
    assert (
        np.abs(log_actual - log_predicted).mean()
        <= 0.7 * np.abs(log_actual - np.log(median)).mean()
    )
    errors = Warehouse(spark, folder).read("errors").first()
    assert errors.model_error == pytest.approx(
        np.abs(log_actual - log_predicted).mean()
    )

    features = prices.build_listing_features(
        auctions.drop("currently", "number_of_bids"), auction_categories
    )
    rescored = prices.predict_prices(prices.load_price_model(spark, folder), features)
    rescored = rescored.join(predictions, "item_id", "left_semi").select(
        "item_id", "predicted_price"
    )
    assert_same_rows(rescored, predictions.drop("actual_price"))


@pytest.mark.parametrize("lessons", [0, 1])
def test_price_model_with_zero_or_one_training_row(spark, folder, lessons):
    end_dates = ["2001-12-15", "2001-12-01"][: lessons + 1]
    rows = [
        dict(item_id=n, currently=8, number_of_bids=1, ends=end)
        for n, end in enumerate(end_dates)
    ]
    tables = table(spark, schemas.AUCTIONS, rows), table(
        spark, schemas.AUCTION_CATEGORIES, []
    )
    predictions = prices.publish_price_model(
        *tables, folder, queries.PRICE_SPLIT_TIME, CLOCK_START
    )
    assert_same_rows(predictions, [(0, 8, 8.0 if lessons else None)])


def test_category_suggestions_outperform_majority_class_baseline(
    spark, larger_dir, folder
):
    tables = load_tables(spark, larger_dir, "auctions", "auction_categories")
    suggestions = categories.publish_category_model(
        *tables, folder, queries.CATEGORY_SPLIT_TIME
    )
    labelled = database(larger_dir).sql("""
        SELECT item_id, first(category ORDER BY size DESC, category), started < '2001-12-15'
        FROM (SELECT *, count(*) OVER (PARTITION BY category) AS size
              FROM (SELECT DISTINCT * FROM auction_categories WHERE COLUMNS(*) IS NOT NULL))
        JOIN auctions USING (item_id)
        WHERE started IS NOT NULL
        GROUP BY item_id, started
    """).fetchall()
    train_labels = [label for _, label, is_training in labelled if is_training]
    rows = collect_rows(suggestions)
    assert_same_rows(
        [row[:2] for row in rows], [row[:2] for row in labelled if not row[2]]
    )
    assert {row[2] for row in rows} <= set(train_labels)

    majority_class = max(set(train_labels), key=train_labels.count)
    accuracy, baseline = np.mean(
        [(row[1] == row[2], row[1] == majority_class) for row in rows], axis=0
    )
    assert accuracy >= baseline + 0.3
    assert_same_rows(
        Warehouse(spark, folder).read("accuracy"), [(len(rows), accuracy, baseline)]
    )


def test_unseen_and_null_item_names_fall_back_to_majority_class(spark):
    train_schema = schemas.build_struct(
        item_name=schemas.TEXT, main_category=schemas.TEXT
    )
    train_df = table(
        spark,
        train_schema,
        [("old map", "Maps"), ("Old coin", "Coins"), (None, "Coins")],
    )
    test_df = table(spark, schemas.AUCTIONS, [(1, "MAP, old"), (2, "vase"), (3, None)])

    def fit_predict(df):
        suggestions = categories.suggest_categories(
            categories.fit_word_rules(df), test_df
        )
        return [
            label
            for _, label in sorted(
                collect_rows(suggestions, "item_id", "suggested_category")
            )
        ]

    assert fit_predict(train_df) == ["Maps", "Coins", "Coins"]
    assert fit_predict(train_df.limit(0)) == [None] * 3


def test_injected_shill_scores_above_repeat_customer_and_other_bidders(
    spark, larger_dir, folder
):
    table_names = "bid_attempts", "auction_bids", "auctions", "auction_users"
    attempts, bids, auctions, users = load_tables(spark, larger_dir, *table_names)
    # Synthetic data: on each of one seller's auctions, "shill" bids three times, then "customer" wins.
    injected_auctions = [{"item_id": item, "seller_id": "crook"} for item in range(8)]
    bid_sequence = [("shill", 5), ("shill", 8), ("shill", 12), ("customer", 13)]
    injected_bids = [
        (item, user, amount) for item in range(8) for user, amount in bid_sequence
    ]
    scores = publish_shill_scores(
        attempts,
        bids.union(table(spark, schemas.AUCTION_BIDS, injected_bids)),
        auctions.union(table(spark, schemas.AUCTIONS, injected_auctions)),
        users.union(
            table(spark, schemas.AUCTION_USERS, [("shill", 0), ("customer", 250)])
        ),
        folder,
    )
    ranked = sorted(collect_rows(scores, "score", "user_id", "seller_id"), reverse=True)
    assert ranked[0][1:] == ("shill", "crook") and ranked[0][0] > 0.8
    assert next(score for score, user, _ in ranked if user == "customer") < 0.5
    assert np.mean([score > 0.5 for score, *_ in ranked]) < 0.05


def test_every_bidder_gets_one_shill_score(spark, rough_dir):
    scores = collect_rows(
        queries.score_shill_bidders(spark, rough_dir), "user_id", "score"
    )
    assert len(dict(scores)) == len(scores) > 30
    assert all(0 < score < 1 for _, score in scores)
