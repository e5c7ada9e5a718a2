"""Tests for writing, reading and loading pipe-delimited files.

All records are synthetic, and some are deliberately corrupted.
"""

import random
from pathlib import Path

import pytest

from gavelmart import schemas
from gavelmart.plans.ingest import queries, staging
from gavelmart.session import temporary_settings
from gavelmart.sources import delimited
from gavelmart.sources.delimited import read_records
from gavelmart.sources.warehouse import Warehouse
from tests import by_hand
from tests.listings import GLOBE_LISTING, LAMP_LISTING, write_listing_files
from tests.support import (
    assert_same_rows,
    collect_rows,
    read_table_rows,
    table,
    coerce_rows,
)


def feed(spark, *records):
    rows = [(record_id, "v2", *record) for record_id, record in enumerate(records, 1)]
    return table(spark, schemas.STAGING_RECORDS, rows)


def write_file(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def test_load_statuses_match_reference_implementation(spark, data_dir):
    expected = by_hand.compute_load_statuses(
        read_table_rows(data_dir, "staging_records")
    )
    assert_same_rows(queries.load_staging_files(spark, data_dir), expected)


def test_load_statuses_are_unchanged_by_hot_key_splitting(spark, rough_dir, splitting):
    expected = by_hand.compute_load_statuses(
        read_table_rows(rough_dir, "staging_records")
    )
    assert_same_rows(queries.load_staging_files(spark, rough_dir), expected)


def test_malformed_quoting_in_plain_file_affects_only_that_line(spark, tmp_path):
    records = [
        '1|"two\nlines"',
        '2|"7" reel"',
        '3|"never closed',
        '4|"a|""b""\r\n\n"',
        "5|",
        "6|x",
    ]
    write_file(
        tmp_path / "category/a.dat", "\n".join(records[:5]) + "\r\n\n" + records[5]
    )
    result = read_records(spark, str(tmp_path), "category")
    assert_same_rows(result.select("payload"), [(record,) for record in records])
    assert result.select("record_id").distinct().count() == len(records)


def test_records_and_line_numbers_are_independent_of_input_splits(
    spark, rough_dir, tmp_path, splitting
):
    payloads = [record[3] for record in read_table_rows(rough_dir, "staging_records")]
    payloads += ["no|quotes"] * 300 + ['1|"' + "a very long field\n" * 2000 + '"']
    files = {
        "a.dat": '1|"two\nlines"\n',
        "b c.dat": "\n".join(payloads) + "\n",
        "b!.dat": "3|x\n",
    }
    expected, line_no = [], 1
    for name, text in files.items():
        write_file(tmp_path / "item" / name, f"\ufeff{text}")
        for payload, raw_text in by_hand.split_plain_records(text):
            expected += [(line_no, payload)] if payload else []
            line_no += raw_text.count("\n")
    assert payloads[-1] in dict(expected).values()
    for partition_size in "128m", "4k":
        with temporary_settings(
            spark, {"spark.sql.files.maxPartitionBytes": partition_size}
        ):
            assert_same_rows(read_records(spark, str(tmp_path), "item"), expected)


def test_ambiguous_record_boundaries_match_reference_parser(spark, tmp_path):
    rng, expected, line_no = random.Random(0), [], 1
    # Synthetic lines with deliberately malformed quoting.
    line_pool = [
        '"',
        '"',
        '|"',
        'a|"b',
        'c"',
        '"|"',
        '"|d',
        '""',
        'e"f',
        '"g"',
        "h",
        "",
        '"\r',
        '"\rx',
    ]
    text = "\n".join([*rng.choices(line_pool, k=3000), ""])
    write_file(tmp_path / "item/a.dat", text)
    for payload, raw_text in by_hand.split_plain_records(text):
        expected += [(line_no, payload)] if payload else []
        line_no += raw_text.count("\n")
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        assert_same_rows(read_records(spark, str(tmp_path), "item"), expected)


def test_unterminated_quote_does_not_consume_following_lines(
    spark, tmp_path, monkeypatch
):
    unquoted_lines = [f"{n}|no quotes" for n in range(25_000)]
    records = [
        '1|"stray',
        *unquoted_lines,
        '2|"three\nshort\nlines"',
        '3|"stray again',
        *unquoted_lines,
    ]
    write_file(tmp_path / "category/a.dat", "\n".join(records))
    captured_spans = []
    original_spans = delimited._spans

    def spy_spans(lines):
        captured_spans.extend(collect_rows(spans_df := original_spans(lines)))
        return spans_df

    monkeypatch.setattr(delimited, "_spans", spy_spans)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        result = read_records(spark, str(tmp_path), "category").orderBy("record_id")
        assert [payload for _, payload in collect_rows(result)] == records
    assert captured_spans == [(25_002, 25_004)]


def test_plain_files_load_into_typed_tables(spark, tmp_path, folder):
    write_file(
        tmp_path / "in/user/a.dat", '"u1"|"None"|"empty"|7\n"u1"|"Rome"|""|8\nu2\n'
    )
    write_file(
        tmp_path / "in/bid/a.dat", "\ufeff" + '1|"u1"|"2001-12-05 09:30:00"|1.005\n' * 2
    )
    statuses = staging.load_files(spark, str(tmp_path / "in"), folder, "v1")

    assert sorted(collect_rows(statuses, "entity", "record_id", "status")) == [
        ("bid", 1, "loaded"),
        ("bid", 2, "repeat"),
        ("user", 1, "loaded"),
        ("user", 2, "key_conflict"),
        ("user", 3, "malformed"),
    ]
    warehouse = Warehouse(spark, folder)
    assert collect_rows(warehouse.read("auction_users")) == [("u1", 7, None, "empty")]
    expected_bids = coerce_rows(
        schemas.AUCTION_BIDS, [(1, "u1", 1.01, "2001-12-05 09:30:00")]
    )
    assert collect_rows(warehouse.read("auction_bids")) == expected_bids
    assert warehouse.read("auctions").isEmpty()
    rejected = warehouse.read("refused_auction_users").select("payload", "reason")
    assert_same_rows(
        rejected, [('"u1"|"Rome"|""|8', "key_conflict"), ("u2", "malformed")]
    )


def test_conversion_writes_sorted_files_and_is_idempotent(spark, tmp_path, folder):
    documents = write_listing_files(
        tmp_path / "in", LAMP_LISTING, GLOBE_LISTING, LAMP_LISTING
    )
    for _ in range(2):
        staging.convert_documents(spark, documents, folder, "v2")
    (current_path,) = Warehouse(spark, folder).paths("category")
    part_files = sorted(Path(current_path.removeprefix("file:")).glob("part-*"))
    lines = "".join(part_file.read_text() for part_file in part_files).splitlines()
    assert lines == [
        '1|"Decor"',
        '1|"Maps"',
        '2|"Decor"',
        '2|"Home"',
        '2|"Lights"',
        '2|"Retro"',
    ]
    assert staging.import_table(spark, folder, "category", "v2").count() == 6


def test_rejects_unknown_dialect(spark, tmp_path, folder):
    with pytest.raises(ValueError, match="v3"):
        staging.load_files(spark, str(tmp_path), folder, "v3")


def test_batch_is_appended_only_without_constraint_violations(spark, folder):
    warehouse = Warehouse(spark, folder).seed(
        auctions=table(spark, schemas.AUCTIONS, [(1,)]),
        auction_users=table(spark, schemas.AUCTION_USERS, [("old", 5)]),
    )
    child_records = [
        ("bid", '2|"new"|3.00|'),
        ("category", '1|"Art"'),
        ("item", '2||||||||"old"|'),
    ]

    def get_row_counts():
        table_names = schemas.ENTITY_TABLES.values()
        return [
            warehouse.read(name, schemas.TABLE_SCHEMAS[name]).count()
            for name in table_names
        ]

    assert collect_rows(
        staging.append_batch(warehouse, feed(spark, *child_records))
    ) == [(1, "bid_user", "new")]
    assert get_row_counts() == [1, 0, 0, 1]

    complete_batch = feed(
        spark, *child_records, ("user", "new|1||"), ("user", "old|9||")
    )
    for _ in range(2):
        assert staging.append_batch(warehouse, complete_batch).isEmpty()
        assert get_row_counts() == [2, 1, 1, 2]
    ratings = warehouse.read("auction_users").select("user_id", "rating")
    assert_same_rows(ratings, [("old", 5), ("new", 1)])


def test_append_deduplicates_against_existing_bids_of_hot_auction(
    spark, folder, splitting
):
    existing_bids = [(1, "u", amount) for amount in range(0, 100, 2)]
    warehouse = Warehouse(spark, folder).seed(
        auctions=table(spark, schemas.AUCTIONS, [(1,)]),
        auction_users=table(spark, schemas.AUCTION_USERS, [("u",)]),
        auction_bids=table(spark, schemas.AUCTION_BIDS, existing_bids),
    )
    staging.append_batch(
        warehouse, feed(spark, *(("bid", f"1|u|{n % 100}|") for n in range(150)))
    )
    assert_same_rows(
        warehouse.read("auction_bids"), [(1, "u", n, None) for n in range(100)]
    )


def test_merge_users_is_idempotent(spark, folder):
    existing_users = table(spark, schemas.AUCTION_USERS, [("a", 1, "Rome"), ("b", 2)])
    warehouse = Warehouse(spark, folder).seed(auction_users=existing_users)
    records = feed(
        spark, *(("user", text) for text in ("a|1|Rome|", "a|1|empty|", "A|3||", "a|"))
    )
    merged = [("a", 1, None, None), ("b", 2, None, None), ("A", 3, None, None)]

    expected_first_run = [
        (*row, outcome) for row, outcome in zip(merged, ["updated", "kept", "inserted"])
    ]
    assert_same_rows(staging.merge_users(warehouse, records), expected_first_run)
    assert_same_rows(
        staging.merge_users(warehouse, records), [(*row, "kept") for row in merged]
    )
    rejected = warehouse.read("refused_user_records")
    assert collect_rows(rejected, "payload", "reason") == [("a|", "malformed")]
    staging.merge_users(warehouse, feed(spark, ("user", "b|")))
    assert_same_rows(
        warehouse.read("refused_user_records").select("payload"), [("a|",), ("b|",)]
    )


def test_malformed_items_are_quarantined_with_raw_payload(spark, folder):
    items = staging.read_feed(
        feed(spark, ("item", "1" + "|" * 9), ("item", "2|")), "item", folder
    )
    assert collect_rows(items, "record_id", "item_id") == [(1, 1)]
    malformed = Warehouse(spark, folder).read("malformed_records")
    assert collect_rows(malformed, "record_id", "payload") == [(2, "2|")]
