"""Tests for building and merging the auction tables from JSON documents."""

import json
import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gavelmart import schemas
from gavelmart.plans.auctions import integrity
from gavelmart.plans.bidding.admission import ALL_RULES, Rules
from gavelmart.plans.bidding.clock import CLOCK_START
from gavelmart.plans.ingest import database, queries, repair, sql, staged_build
from gavelmart.sources.documents import parse_documents
from gavelmart.sources.tables import load_entities, load_table
from gavelmart.sources.warehouse import Warehouse
from tests import by_hand, support
from tests.listings import GLOBE_LISTING, LAMP_LISTING, SHRED_SQL, write_listing_files
from tests.stopping import Stopped, stopping_before_publishing
from tests.support import assert_same_rows, collect_rows, table


def get_shredded_rows(data_dir: str) -> dict[str, list]:
    run_sql = support.database(data_dir).sql
    return {
        entity: run_sql(statement).fetchall() for entity, statement in SHRED_SQL.items()
    }


def get_expected_loaded_rows(data_dir: str) -> list[list]:
    return [
        by_hand.load_sorted(*entity_and_rows)
        for entity_and_rows in get_shredded_rows(data_dir).items()
    ]


def write_valid_documents(data_dir: str, path: Path) -> str:
    """Copy the documents to `path`, dropping data that a constrained build quarantines or ignores."""
    files = []
    for name, body in support.read_table_rows(data_dir, "auction_files"):
        try:
            listings = [
                entry for entry in json.loads(body)["Items"] if isinstance(entry, dict)
            ]
        except (ValueError, KeyError, TypeError):
            continue
        valid_listings = [
            entry | {"Bids": None} if entry.get("Number_of_Bids") == "0" else entry
            for entry in listings
            if None not in (entry.get("Location"), entry.get("Country"))
        ]
        files.append((name, json.dumps({"Items": valid_listings})))
    documents = support.to_arrow_table(schemas.AUCTION_FILES, files)
    pq.write_table(documents, path / "auction_files.parquet")
    return str(path)


def test_build_matches_reference_loader(spark, data_dir):
    items, categories, bids, users = get_expected_loaded_rows(data_dir)
    ratings = {user[0]: user[1] for user in users}
    category_counts = Counter(item for item, _ in categories)
    expected = []
    for item, _, price, *_, seller, _ in items:
        amounts = [bid[2] for bid in bids if bid[0] == item]
        non_null_amounts = [amount for amount in amounts if amount is not None]
        aggregates = (
            category_counts[item],
            len(amounts),
            sum(non_null_amounts) if non_null_amounts else None,
        )
        expected.append((item, seller, price, ratings.get(seller), *aggregates))
    assert_same_rows(queries.build_auction_tables(spark, data_dir), expected)


def test_report_counts_loaded_rows(spark, rough_dir):
    items, categories, bids, users = get_expected_loaded_rows(rough_dir)
    sellers = {item[8] for item in items} & {user[0] for user in users}
    high_bid_items = {bid[0] for bid in bids if (bid[2] or 0) > 100}
    expected = (
        len(users),
        sum(user[2] == "New York" for user in users),
        list(Counter(item for item, _ in categories).values()).count(4),
        min((-item[2], item[0]) for item in items if item[2] is not None)[1],
        sum(user[0] in sellers and (user[1] or 0) > 1000 for user in users),
        len(sellers & {bid[1] for bid in bids}),
        len({category for item, category in categories if item in high_bid_items}),
    )
    assert collect_rows(queries.auction_report_from_files(spark, rough_dir)) == [
        expected
    ]


def test_constrained_build_reconciles_row_counts(spark, data_dir, tmp_path):
    source_rows = get_shredded_rows(write_valid_documents(data_dir, tmp_path))
    valid_items = [
        row for row in source_rows["item"] if None in row[6:8] or row[7] > row[6]
    ]
    loaded = {
        entity: by_hand.load_sorted(entity, rows)
        for entity, rows in (source_rows | {"item": valid_items}).items()
    }
    item_ids, user_ids = (
        {None, *(row[0] for row in loaded[name])} for name in ("item", "user")
    )
    orphan_counts = {
        "item": sum(row[8] not in user_ids for row in loaded["item"]),
        "category": sum(row[0] not in item_ids for row in loaded["category"]),
        "bid": sum(
            row[0] not in item_ids or row[1] not in user_ids for row in loaded["bid"]
        ),
        "user": 0,
    }
    expected = [
        (
            name,
            len(rows),
            len(loaded[name]),
            len(rows) - len(loaded[name]),
            orphan_counts[name],
        )
        for name, rows in source_rows.items()
    ]
    summary = queries.build_constrained_database(spark, data_dir)
    assert_same_rows(summary, [*expected, ("clock", 1, 1, 0, 0)])


def test_admission_on_built_database_matches_reference(spark, data_dir, tmp_path):
    documents = load_table(spark, data_dir, "auction_files")
    warehouse = database.build_constrained_database(
        spark, documents, str(tmp_path / "built")
    )
    shutil.copyfile(
        f"{data_dir}/listing_attempts.parquet", tmp_path / "bid_attempts.parquet"
    )
    shutil.copyfile(f"{data_dir}/clock_ticks.parquet", tmp_path / "clock_ticks.parquet")
    for name in schemas.ENTITY_TABLES.values():
        pq.write_table(warehouse.read(name).toArrow(), tmp_path / f"{name}.parquet")
    expected = list(by_hand.summarize_bidding(str(tmp_path)))
    assert any(accepted for *_, accepted, _ in expected)
    assert_same_rows(queries.bid_on_built_database(spark, data_dir), expected)


def test_repaired_tables_pass_audits_and_row_counts_reconcile(spark, rough_dir, folder):
    stored = load_entities(spark, rough_dir)
    outcomes = collect_rows(repair.repair_tables(stored, folder))
    published = Warehouse(spark, folder)
    repaired = {
        entity: published.read(name) for entity, name in schemas.ENTITY_TABLES.items()
    }
    assert integrity.audit_primary_keys(repaired).isEmpty()
    assert integrity.audit_foreign_keys(repaired).isEmpty()
    assert integrity.audit_unique_bid_times(repaired["bid"]).isEmpty()
    assert integrity.audit_auction_dates(repaired["item"]).isEmpty()

    source_rows = {entity: set(collect_rows(df)) for entity, df in stored.items()}
    user_ids = {row[0] for row in source_rows["user"]}
    item_ids = {
        row[0]
        for row in source_rows["item"]
        if row[8] in {None, *user_ids} and (None in row[6:8] or row[7] > row[6])
    }
    non_null_key_bids = [bid for bid in source_rows["bid"] if None not in bid[:3]]
    valid_bids = [
        bid for bid in non_null_key_bids if bid[0] in item_ids and bid[1] in user_ids
    ]
    assert_same_rows(
        repaired["item"], [row for row in source_rows["item"] if row[0] in item_ids]
    )
    assert_same_rows(repaired["bid"], by_hand.load_sorted("bid", valid_bids))
    for entity, rows in source_rows.items():
        assert sum(count for name, _, count in outcomes if name == entity) == len(rows)


def test_rebuild_replaces_tables_atomically(spark, tmp_path, folder, monkeypatch):
    first_dir = write_listing_files(tmp_path / "a", GLOBE_LISTING, LAMP_LISTING, {})
    second_dir = write_listing_files(tmp_path / "b", LAMP_LISTING)
    assert collect_rows(database.report_from_files(spark, first_dir, folder)) == [
        (2, 1, 1, 1, 1, 0, 2)
    ]

    with stopping_before_publishing(monkeypatch), pytest.raises(Stopped):
        database.build_auction_tables(spark, second_dir, folder)
    warehouse = Warehouse(spark, folder)
    assert [
        warehouse.read(name).count() for name in schemas.ENTITY_TABLES.values()
    ] == [2, 6, 1, 2]
    unreadable = [("cut off.json", "broken"), ("nothing.json", "empty")]
    assert_same_rows(warehouse.read("unreadable_files"), unreadable)
    quarantined = collect_rows(
        warehouse.read("set_aside_listings"), "file_name", "listing_no", "reason"
    )
    assert quarantined == [("items.json", 3, "no_id")]

    rebuilt = database.build_auction_tables(spark, second_dir, folder)
    assert [rebuilt.read(name).count() for name in schemas.ENTITY_TABLES.values()] == [
        1,
        4,
        0,
        1,
    ]
    for name in schemas.ENTITY_TABLES.values():
        assert rebuilt.read(name).schema == schemas.TABLE_SCHEMAS[name]


def test_constrained_build_quarantines_rejected_rows(spark, tmp_path, folder):
    zero_duration_listing = GLOBE_LISTING | {"Ends": GLOBE_LISTING["Started"]}
    listings = (
        zero_duration_listing,
        LAMP_LISTING,
        LAMP_LISTING | {"Name": "Lamp!"},
        LAMP_LISTING | {"ItemID": "3", "Country": None},
    )
    warehouse = database.build_constrained_database(
        spark, write_listing_files(tmp_path / "a", *listings), folder
    )

    assert collect_rows(warehouse.read("auctions"), "item_id", "item_name") == [
        (2, "Lamp")
    ]
    rejected = warehouse.read("refused_auctions").select("item_id", "reason")
    assert_same_rows(rejected, [(1, "check_failed"), (2, "dup_key")])
    assert collect_rows(warehouse.read("set_aside_listings"), "item_id", "reason") == [
        (3, "no_location")
    ]
    orphan_counts = warehouse.read("orphans").groupBy("link").count()
    assert_same_rows(orphan_counts, [("category_item", 2), ("bid_item", 1)])
    assert collect_rows(warehouse.read("clock")) == [(CLOCK_START,)]


def test_merge_is_idempotent_and_atomic(spark, tmp_path, folder, monkeypatch):
    existing_rows = [
        {"item_id": 1, "number_of_bids": 0},
        {"item_id": 7, "number_of_bids": 0},
    ]
    Warehouse(spark, folder).seed(
        auctions=table(spark, schemas.AUCTIONS, existing_rows)
    )
    batch_dir = write_listing_files(tmp_path / "a", GLOBE_LISTING, LAMP_LISTING)

    with stopping_before_publishing(monkeypatch), pytest.raises(Stopped):
        database.merge_listings(Warehouse(spark, folder), batch_dir)
    unchanged = Warehouse(spark, folder).read("auctions")
    assert_same_rows(unchanged, support.coerce_rows(schemas.AUCTIONS, existing_rows))

    first_merge = database.merge_listings(Warehouse(spark, folder), batch_dir)
    outcomes = [(1, "updated"), (2, "inserted"), (7, "kept")]
    assert_same_rows(first_merge.select("item_id", "outcome"), outcomes)
    second_merge = database.merge_listings(Warehouse(spark, folder), batch_dir)
    assert_same_rows(
        second_merge, [(*row[:-1], "kept") for row in collect_rows(first_merge)]
    )


def test_merge_appends_to_quarantine_and_reads_hidden_files(spark, tmp_path, folder):
    warehouse = database.build_auction_tables(
        spark, write_listing_files(tmp_path / "a", {"Name": "first"}), folder
    )
    batch_dir = tmp_path / "b"
    batch_dir.mkdir()
    files = {
        "_b.json": [GLOBE_LISTING],
        ".c.json": [LAMP_LISTING, {"Name": "second"}],
        ".json": [{"ItemID": "3"}],
    }
    for name, listings in files.items():
        (batch_dir / name).write_text(json.dumps({"Items": listings}))
    (batch_dir / "_day=1.json").write_text("{")
    for _ in range(2):
        merged = database.merge_listings(warehouse, str(batch_dir))
    assert_same_rows(merged.select("item_id"), [(1,), (2,)])
    assert_same_rows(
        warehouse.read("set_aside_listings").select("Name"), [("first",), ("second",)]
    )
    unreadable = [("cut off.json",), ("nothing.json",), ("_day=1.json",)]
    assert_same_rows(warehouse.read("unreadable_files").select("file_name"), unreadable)


def test_parser_requires_single_object_with_string_leaf_values(spark):
    # Synthetic documents, most of them deliberately malformed.
    expected_statuses = {
        '{"Items":[{"ItemID":"1","Currently": 12500000.0}]}': "broken",
        '{"Items":[{"ItemID":"1","Name": {"a":[1]}}]}': "broken",
        '{"Items":[{"Category":["a", null, 7]}]}': "broken",
        '{"Items":[{"Category":["a", ["b"]]}]}': "broken",
        '{"Items":[{"Bids":[{"Bid":{"Bidder":{"Rating"\n:\ntrue}}}]}]}': "broken",
        '{"Items":[{"\\u004eame":5}]}': "broken",
        '{"Items":[{"ItemID":"1"}]},{"_closing":"x"}]} junk': "broken",
        '{"Items":[]}], "parts": [{"Items":[]}': "broken",
        '{"Items":[{"Name":"\\"Name\\": 5","Category":["a\\"]", null],"Ends":null}]}': "read",
        '{"Items":[{"Name":"x","Other":{"Name":5,"Category":[1]},"Rating":3}],"Time":1}': "read",
        '{"Items":[{"\\u004eame":"5"}]}': "read",
    }
    files = [(f"{i}.json", body) for i, body in enumerate(expected_statuses)]
    parsed = parse_documents(table(spark, schemas.AUCTION_FILES, files).repartition(2))
    assert_same_rows(
        parsed.drop("items"), [(name, expected_statuses[body]) for name, body in files]
    )


def test_staged_build_matches_reference_loader(spark, data_dir, tmp_path):
    converted = support.database(write_valid_documents(data_dir, tmp_path)).sql(
        sql.CONVERT_JSON_TO_STAGING
    )
    records = [
        (n, *row) for n, row in enumerate(converted.fetchall()) if row[0] == "v2"
    ]
    payloads = {record[0]: record[3] for record in records}
    expected = [
        (row[2], payloads[row[0]], row[3])
        for row in by_hand.compute_load_statuses(records)
    ]

    documents = load_table(spark, data_dir, "auction_files")
    warehouse = staged_build.build_from_load_files(
        spark, documents, str(tmp_path / "built")
    )
    audit_rows = staged_build.build_load_audit(warehouse).collect()
    assert_same_rows([row[:3] for row in audit_rows], expected)
    assert all(row[3:] == (None, None) for row in audit_rows if row.status != "loaded")

    loaded = {
        entity: collect_rows(warehouse.read(name))
        for entity, name in schemas.ENTITY_TABLES.items()
    }
    item_ids, user_ids = (
        {None, *(row[0] for row in loaded[name])} for name in ("item", "user")
    )
    parent_keys = {
        "item": {8: user_ids},
        "category": {0: item_ids},
        "bid": {0: item_ids, 1: user_ids},
        "user": {},
    }
    assert_same_rows(
        [(row.entity, *row[3:]) for row in audit_rows if row.status == "loaded"],
        [
            (
                name,
                row.count(None),
                any(
                    row[fk_index] not in ids
                    for fk_index, ids in parent_keys[name].items()
                ),
            )
            for name, rows in loaded.items()
            for row in rows
        ],
    )
    assert warehouse.read("orphans").isEmpty() != any(row.orphan for row in audit_rows)
    assert collect_rows(warehouse.read("clock")) == [(CLOCK_START,)]
    assert (
        warehouse.read("rules").count() == 9 and Rules.published(warehouse) == ALL_RULES
    )
