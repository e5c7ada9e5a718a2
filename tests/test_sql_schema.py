"""Test publishing tables to a named SQL schema for use by Spark SQL and external tools."""

import duckdb
import pytest

from gavelmart import schemas
from gavelmart.cli import main
from gavelmart.plans.retail import sql
from gavelmart.plans.retail.publishing import (
    holiday_week_ranking,
    publish_retail_schema,
)
from gavelmart.sources.sql_schema import publish_schema, register_schema
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    database,
    collect_scan_metrics,
    read_table_rows,
)


@pytest.fixture
def schema(spark):
    yield "chain"
    spark.sql("DROP SCHEMA IF EXISTS chain CASCADE")


def test_republishing_is_idempotent_for_external_tools_and_later_sessions(
    spark, rough_dir, folder, schema, capsys
):
    publish_retail_schema(spark, rough_dir, folder, schema)
    main(["publish", rough_dir, folder, "--schema", schema, "--rows", "1"])
    source_names = {"sales": "weekly_sales", "temporaldata": "store_weeks"}
    for name in "sales", "stores", "holidays", "temporaldata":
        source_name = source_names.get(name, name)
        columns = ", ".join(schemas.TABLE_SCHEMAS[source_name].names)
        actual = duckdb.sql(
            f"SELECT {columns} FROM '{folder}/{schema}/{name}/**/*.parquet'"
        )
        assert_same_rows(actual.fetchall(), read_table_rows(rough_dir, source_name))

    original_files = spark.table(f"{schema}.stores").inputFiles()
    spark.sql(f"DROP SCHEMA {schema} CASCADE")
    capsys.readouterr()
    main(["sql", folder, f"SELECT count(*) FROM {schema}.sales", "--schema", schema])
    assert (
        f" {len(read_table_rows(rough_dir, 'weekly_sales'))}|"
        in capsys.readouterr().out
    )
    assert spark.table(f"{schema}.stores").inputFiles() == original_files
    assert_matches_sql(
        holiday_week_ranking(spark, schema), rough_dir, sql.PUBLISH_RETAIL_SCHEMA
    )


def test_ranking_prunes_partitions_without_holiday_weeks(
    spark, sample_dir, folder, schema
):
    ranking_df = publish_retail_schema(spark, sample_dir, folder, schema)
    select_months_sql = "SELECT date_trunc('month', weekdate) FROM"
    holiday_months_sql = f"{select_months_sql} weekly_sales INTERSECT {select_months_sql} holidays WHERE isholiday"
    partitions_read = max(
        scan["numPartitions"] for scan in collect_scan_metrics(ranking_df)
    )
    assert partitions_read == len(
        database(sample_dir).sql(holiday_months_sql).fetchall()
    )
    assert 2 * partitions_read < spark.sql(f"SHOW PARTITIONS {schema}.sales").count()


def test_row_count_mismatch_aborts_publish(spark, folder, schema, monkeypatch):
    publish_schema(spark, folder, schema, {"numbers": spark.range(2)})
    mismatched_df = spark.range(5)
    monkeypatch.setattr(mismatched_df, "count", lambda: 6)
    with pytest.raises(RuntimeError, match="5 rows"):
        publish_schema(
            spark, folder, schema, {"numbers": mismatched_df, "more": spark.range(1)}
        )
    assert register_schema(spark, folder, schema) == [f"{schema}.numbers"]
    assert_same_rows(spark.table(f"{schema}.numbers"), [(0,), (1,)])


def test_rejects_invalid_names_unknown_schemas_and_managed_tables(
    spark, folder, schema
):
    with pytest.raises(ValueError, match="letter"):
        publish_schema(spark, folder, "../up", {"numbers": spark.range(1)})
    with pytest.raises(LookupError):
        register_schema(spark, folder, schema)
    publish_schema(spark, folder, schema, {"numbers": spark.range(1)})
    spark.range(3).write.saveAsTable(f"{schema}.notes")
    with pytest.raises(ValueError, match="external"):
        publish_schema(spark, folder, schema, {"notes": spark.range(1)})
    assert spark.table(f"{schema}.notes").count() == 3
