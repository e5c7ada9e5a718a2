"""The command line: `python -m gavelmart <command> ...`, or the same through spark-submit."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gavelmart.catalog import discover_queries
from gavelmart.functions.records import DIALECTS
from gavelmart.plans.bidding import admission, jobs, rule_changes
from gavelmart.plans.ingest import database, export, staged_build, staging
from gavelmart.plans.retail import mart, publishing, suite
from gavelmart.session import build_session
from gavelmart.sources.sql_schema import register_schema
from gavelmart.sources.tables import load_tables
from gavelmart.sources.warehouse import Warehouse

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], DataFrame | None]


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of what it reports."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32}{query.__doc__}")
        return
    report = options.run(SparkSession.getActiveSession() or build_session(), options)
    if report is not None:
        report.show(options.rows, truncate=40)


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """run a listed query on a folder of tables"""
    result = discover_queries()[options.name](spark, options.tables)
    if options.output is None:
        return result
    return Warehouse(spark, options.output).publish(options.name, result)


def _build(spark: SparkSession, options: Options) -> DataFrame:
    """build the auction tables from JSON documents"""
    if options.through_load_files:
        built = staged_build.build_from_load_files(
            spark, options.documents, options.database
        )
        return database.load_summary(built)
    if options.constrained:
        built = database.build_constrained_database(
            spark, options.documents, options.database
        )
        return database.load_summary(built)
    return database.report_from_files(spark, options.documents, options.database)


def _merge(spark: SparkSession, options: Options) -> DataFrame:
    """upsert newer listings into a database"""
    merged = database.merge_listings(
        Warehouse(spark, options.database), options.documents
    )
    return merged.groupBy("outcome").count()


def _export(spark: SparkSession, options: Options) -> None:
    """write a folder's auction tables as JSON documents"""
    print(export.export_documents(spark, options.tables, options.output))


def _convert(spark: SparkSession, options: Options) -> None:
    """write JSON documents as pipe-delimited load files"""
    staging.convert_documents(
        spark, options.documents, options.load_files, options.dialect
    )


def _load(spark: SparkSession, options: Options) -> DataFrame:
    """build the auction tables from pipe-delimited load files"""
    statuses = staging.load_files(
        spark, options.load_files, options.database, options.dialect
    )
    return statuses.groupBy("entity", "status").count().orderBy("entity", "status")


def _admit(spark: SparkSession, options: Options) -> DataFrame:
    """apply a folder with bid_attempts and clock_ticks to a database, once"""
    target = Warehouse(spark, options.database)
    attempts, ticks = load_tables(
        spark, options.delivery, "bid_attempts", "clock_ticks"
    )
    rules = admission.Rules.without(
        [*admission.Rules.published(target).off, *options.without]
    )
    jobs.apply_batch(target, attempts, ticks, rules)
    return admission.read_verdicts(target).groupBy("verdict").count().orderBy("verdict")


def _rules(spark: SparkSession, options: Options) -> DataFrame:
    """drop or add a database's bidding rules for all later deliveries, and list them"""
    target = Warehouse(spark, options.database)
    if options.drop or options.add:
        rule_changes.update_rules(target, options.drop, options.add)
    return admission.Rules.published(target).as_table(spark)


def _mart(spark: SparkSession, options: Options) -> DataFrame:
    """publish the weekly sales with their stores and conditions as one table"""
    return mart.publish_sales_mart(spark, options.tables, options.output)


def _retail(spark: SparkSession, options: Options) -> DataFrame:
    """publish the ten retail reports"""
    return suite.publish_reports(spark, options.tables, options.reports)


def _publish(spark: SparkSession, options: Options) -> DataFrame:
    """publish the retail tables under a schema's name"""
    return publishing.publish_retail_schema(
        spark, options.tables, options.output, options.schema
    )


def _sql(spark: SparkSession, options: Options) -> DataFrame:
    """run a Spark SQL query on the tables that a job published"""
    if options.schema is None:
        Warehouse(spark, options.database).create_views()
    else:
        register_schema(spark, options.database, options.schema)
    return spark.sql(options.statement)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gavelmart")
    commands = parser.add_subparsers(dest="command", required=True)

    def add(run: Command, *positionals: str) -> argparse.ArgumentParser:
        command = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        command.set_defaults(run=run)
        command.add_argument(
            "--rows", type=int, default=30, help="how many rows to show"
        )
        for name in positionals:
            command.add_argument(name)
        return command

    commands.add_parser("list", help="name and describe all queries")
    query = add(_query)
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("tables")
    query.add_argument("--output", help="a folder in which to publish the whole result")
    build = add(_build, "documents", "database")
    build.add_argument(
        "--through-load-files",
        action="store_true",
        help="make a constrained build by way of plain load files, which are kept",
    )
    build.add_argument(
        "--constrained",
        action="store_true",
        help="check dates, audit links and start the clock",
    )
    add(_merge, "documents", "database")
    add(_export, "tables", "output")
    for command in add(_convert, "documents", "load_files"), add(
        _load, "load_files", "database"
    ):
        command.add_argument("--dialect", choices=DIALECTS, required=True)
    add(_admit, "delivery", "database").add_argument(
        "--without",
        nargs="+",
        default=[],
        metavar="rule",
        help="rules to leave out this time",
    )
    rules = add(_rules, "database")
    for option in "--drop", "--add":
        rules.add_argument(option, nargs="+", default=[], metavar="rule")
    add(_mart, "tables", "output")
    add(_retail, "tables", "reports")
    add(_publish, "tables", "output").add_argument(
        "--schema", default=publishing.DEFAULT_SCHEMA
    )
    add(_sql, "database", "statement").add_argument(
        "--schema", help="read the tables that were published under this name"
    )
    return parser
