"""End-to-end CLI tests, from document ingestion to bid admission."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gavelmart import schemas
from gavelmart.catalog import discover_queries
from gavelmart.cli import main
from gavelmart.plans.bidding.clock import CLOCK_START
from gavelmart.sources.warehouse import Warehouse
from tests.listings import GLOBE_LISTING, LAMP_LISTING, write_listing_files
from tests.support import to_arrow_table, assert_same_rows, collect_rows


def test_list_and_query_commands(spark, sample_dir, folder, capsys):
    main(["list"])
    assert "The number of registered users." in capsys.readouterr().out
    main(["query", "user_count", sample_dir, "--output", folder])
    assert Warehouse(spark, folder).read("user_count").first().users > 0
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", sample_dir])


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in discover_queries() if f"`{name}`" not in readme] == []


def test_convert_then_load_matches_build(spark, tmp_path):
    documents = write_listing_files(tmp_path / "documents", GLOBE_LISTING, LAMP_LISTING)
    built_dir, files_dir, loaded_dir = (
        str(tmp_path / name) for name in ("built", "files", "loaded")
    )
    main(["build", documents, built_dir])
    main(["convert", documents, files_dir, "--dialect", "v2"])
    main(["load", files_dir, loaded_dir, "--dialect", "v2"])
    for name in schemas.ENTITY_TABLES.values():
        assert_same_rows(
            Warehouse(spark, loaded_dir).read(name),
            Warehouse(spark, built_dir).read(name),
        )


def test_admit_updates_database_and_rebuild_resets_it(spark, tmp_path, folder, capsys):
    documents = write_listing_files(tmp_path / "documents", GLOBE_LISTING, LAMP_LISTING)
    for name, rows in ("bid_attempts", [(1, 2, "u2", CLOCK_START, 7.25)]), (
        "clock_ticks",
        [],
    ):
        pq.write_table(
            to_arrow_table(schemas.TABLE_SCHEMAS[name], rows),
            tmp_path / f"{name}.parquet",
        )
    main(["build", documents, folder, "--constrained"])
    main(["rules", folder, "--drop", "not_after_end"])
    main(["admit", str(tmp_path), folder, "--without", "min_amount"])
    disabled_rules = collect_rows(
        Warehouse(spark, folder).read("deliveries"), "rules_off"
    )
    assert disabled_rules == [(["min_amount", "not_after_end"],)]
    capsys.readouterr()
    main(["sql", folder, "SELECT currently FROM auctions WHERE item_name = 'Lamp'"])
    assert "7.25" in capsys.readouterr().out

    main(["build", documents, folder, "--constrained"])
    rebuilt = Warehouse(spark, folder)
    assert "accepted_bids" not in rebuilt and not rebuilt.properties
    assert collect_rows(rebuilt.read("auctions").where("item_id = 2"), "currently") == [
        (5,)
    ]
