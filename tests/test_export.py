"""Tests that exported documents are plain JSON and shred back into their source tables."""

import json
from pathlib import Path

from pyspark.sql.functions import col

from gavelmart import schemas
from gavelmart.cli import main
from gavelmart.functions.formatting import format_dollars, format_listing_time
from gavelmart.plans.ingest.export import export_documents
from gavelmart.plans.ingest.shredding import shred
from gavelmart.sources.documents import (
    BIDDER_SCHEMA,
    LISTING_SCHEMA,
    read_document_batch,
)
from tests.support import assert_matches_sql, collect_rows, read_table_rows, table


def test_formats_amounts_and_timestamps_in_listing_format(spark):
    cases = {
        ("1204.75", "2001-12-07 18:04:59.999"): ("$1,204.75", "Dec-07-01 18:04:59"),
        ("0.5", "2001-04-01 02:30:00"): ("$0.50", "Apr-01-01 02:30:00"),
        ("9999999999999999.99", "2100-01-01"): ("$9,999,999,999,999,999.99", None),
        ("-0.01", "1999-12-31 23:59:59"): (None, None),
    }
    input_df = table(
        spark, schemas.build_struct(money=schemas.MONEY, time=schemas.TIME), cases
    )
    formatted_df = input_df.select(
        format_dollars(col("money")), format_listing_time(col("time"))
    )
    assert collect_rows(formatted_df) == list(cases.values())


def test_repeated_export_writes_each_auction_once_and_quarantines_orphans(
    spark, rough_dir, folder
):
    main(["export", rough_dir, folder])
    export_path = export_documents(spark, rough_dir, folder, listings_per_file=7)
    documents = [
        json.loads(path.read_bytes())
        for path in Path(folder, "current").rglob("*.json")
    ]
    listings = [listing for document in documents for listing in document["Items"]]
    stored_ids = [str(auction[0]) for auction in read_table_rows(rough_dir, "auctions")]
    assert len(documents) > 3 and sorted(
        listing["ItemID"] for listing in listings
    ) == sorted(stored_ids)
    assert all(list(listing) == LISTING_SCHEMA.names for listing in listings)
    bidders = [
        entry["Bid"]["Bidder"] for listing in listings for entry in listing["Bids"]
    ]
    assert bidders and all(list(bidder) == BIDDER_SCHEMA.names for bidder in bidders)

    for name in "auction_categories", "auction_bids":
        orphans = spark.read.parquet(f"{folder}/current/orphan_{name}")
        assert_matches_sql(
            orphans, rough_dir, f"FROM {name} ANTI JOIN auctions USING (item_id)"
        )
    shredded = shred(read_document_batch(spark, export_path).listings)
    unchanged_columns = (
        "item_id",
        "item_name",
        "number_of_bids",
        "seller_id",
        "description",
    )
    items = shredded["item"].select(*unchanged_columns)
    assert_matches_sql(
        items, rough_dir, f"SELECT {', '.join(unchanged_columns)} FROM auctions"
    )
    categories_sql = "auction_categories SEMI JOIN auctions USING (item_id) WHERE category IS NOT NULL"
    assert_matches_sql(
        shredded["category"], rough_dir, f"SELECT DISTINCT * FROM {categories_sql}"
    )
