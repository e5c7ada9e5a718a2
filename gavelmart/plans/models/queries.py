"""Entry points that train and apply the models on the tables in a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from gavelmart.plans.bidding.clock import CLOCK_START
from gavelmart.plans.models import (
    categories,
    forecast,
    prices,
    regression,
    segments,
    shills,
)
from gavelmart.plans.models.reviewed_shills import publish_review_scores
from gavelmart.sources.scratch import create_scratch_folder
from gavelmart.sources.tables import load_table, load_tables

# Train/test split points: models are trained on earlier data and evaluated on later data.
SALES_CUTOFF = date(2012, 10, 26)
PRICE_SPLIT_TIME = datetime(2001, 12, 10)
CATEGORY_SPLIT_TIME = datetime(2001, 12, 15)


def sales_driver_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of sales on the four local conditions for each department."""
    return regression.fit_sales_regression(
        *load_tables(spark, data_dir, "weekly_sales", "store_weeks")
    )


def forecast_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast thirteen weeks of sales for every active store department."""
    sales, holidays = load_tables(spark, data_dir, "weekly_sales", "holidays")
    output_dir = create_scratch_folder(spark, "forecasts")
    return forecast.publish_forecasts(sales, holidays, output_dir, SALES_CUTOFF)


def segment_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four segments by department sales mix."""
    sales = load_table(spark, data_dir, "weekly_sales")
    return segments.segment_stores(sales, create_scratch_folder(spark, "segments"))


def predict_final_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual prices for the most recently sold auctions."""
    auctions, auction_categories = load_tables(
        spark, data_dir, "auctions", "auction_categories"
    )
    output_dir = create_scratch_folder(spark, "price-model")
    return prices.publish_price_model(
        auctions, auction_categories, output_dir, PRICE_SPLIT_TIME, CLOCK_START
    )


def suggest_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suggested and actual main categories for the newest auctions."""
    auctions, auction_categories = load_tables(
        spark, data_dir, "auctions", "auction_categories"
    )
    output_dir = create_scratch_folder(spark, "category-model")
    return categories.publish_category_model(
        auctions, auction_categories, output_dir, CATEGORY_SPLIT_TIME
    )


def score_shill_bidders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bidder's shill score, with the associated seller and feature values."""
    table_names = "bid_attempts", "auction_bids", "auctions", "auction_users"
    output_dir = create_scratch_folder(spark, "shills")
    return shills.publish_shill_scores(
        *load_tables(spark, data_dir, *table_names), output_dir
    )


def learn_shills_from_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every bidder in the archived season with a model trained on moderator labels."""
    tables = load_tables(
        spark, data_dir, "past_bids", "past_auctions", "bidder_reviews"
    )
    return publish_review_scores(
        *tables, create_scratch_folder(spark, "reviewed-shills")
    )
