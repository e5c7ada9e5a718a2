"""Schemas of all tables that the jobs read or maintain."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
COUNT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


def build_struct(**columns: DataType) -> StructType:
    """Build a `StructType` of nullable fields, in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


AUCTIONS = build_struct(
    item_id=ID,
    item_name=TEXT,
    currently=MONEY,
    first_bid=MONEY,
    buy_price=MONEY,
    number_of_bids=INT,
    started=TIME,
    ends=TIME,
    seller_id=TEXT,
    description=TEXT,
)
AUCTION_CATEGORIES = build_struct(item_id=ID, category=TEXT)
AUCTION_BIDS = build_struct(item_id=ID, user_id=TEXT, amount=MONEY, bid_time=TIME)
AUCTION_USERS = build_struct(user_id=TEXT, rating=INT, user_location=TEXT, country=TEXT)

AUCTION_FILES = build_struct(file_name=TEXT, body=TEXT)
STAGING_RECORDS = build_struct(record_id=ID, dialect=TEXT, entity=TEXT, payload=TEXT)
BID_ATTEMPTS = build_struct(
    seq=ID, item_id=ID, user_id=TEXT, bid_time=TIME, amount=MONEY
)
CLOCK_TICKS = build_struct(seq=ID, tick_time=TIME)

PAST_AUCTIONS = build_struct(
    item_id=ID, seller_id=TEXT, first_bid=MONEY, started=TIME, ends=TIME
)
BIDDER_REVIEWS = build_struct(
    review_id=ID, user_id=TEXT, reviewed_on=DATE, is_shill=BooleanType()
)

WEEKLY_SALES = build_struct(store=ID, dept=ID, weekdate=DATE, weeklysales=MONEY)
STORES = build_struct(store=ID, store_type=TEXT, store_size=INT)
STORE_WEEKS = build_struct(
    store=ID,
    weekdate=DATE,
    temperature=DOUBLE,
    fuelprice=DOUBLE,
    cpi=DOUBLE,
    unemploymentrate=DOUBLE,
)
HOLIDAYS = build_struct(weekdate=DATE, isholiday=BooleanType())

TABLE_SCHEMAS = {
    "auctions": AUCTIONS,
    "auction_categories": AUCTION_CATEGORIES,
    "auction_bids": AUCTION_BIDS,
    "auction_users": AUCTION_USERS,
    "auction_files": AUCTION_FILES,
    "staging_records": STAGING_RECORDS,
    "bid_attempts": BID_ATTEMPTS,
    "listing_attempts": BID_ATTEMPTS,
    "clock_ticks": CLOCK_TICKS,
    "past_auctions": PAST_AUCTIONS,
    "past_bids": AUCTION_BIDS,
    "bidder_reviews": BIDDER_REVIEWS,
    "weekly_sales": WEEKLY_SALES,
    "stores": STORES,
    "store_weeks": STORE_WEEKS,
    "holidays": HOLIDAYS,
}

# Target table for each entity type of incoming auction records.
ENTITY_TABLES = {
    "item": "auctions",
    "category": "auction_categories",
    "bid": "auction_bids",
    "user": "auction_users",
}
