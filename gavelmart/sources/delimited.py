"""Read, parse and format pipe-delimited load files, stored in one subfolder per entity.

In plain files, records end with a newline, which may also occur inside quoted fields. A record is
any sequence of well-formed fields up to a line ending. Otherwise a single line is treated as the
record, so malformed quoting affects only that line.

In numbered files, each record has a `<record_id>|` prefix and a terminator that never occurs in the
data, so even a record with malformed quoting stays intact and keeps its source-assigned ID.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    url_decode,
    when,
)

from gavelmart.functions import records
from gavelmart.functions.nulls import all_present, null_as_false
from gavelmart.functions.parsing import with_pushdown_barrier, parse_integer
from gavelmart.functions.records import FIELD_PATTERN, QUOTED_FIELD_PREFIX, Dialect
from gavelmart.operators import running
from gavelmart.schemas import ID, TEXT, build_struct
from gavelmart.sources.scratch import materialize
from gavelmart.sources.tables import empty_table
from gavelmart.sources.warehouse import Warehouse

RECORDS = build_struct(record_id=ID, payload=TEXT)

_ENDS_IN_QUOTES = rf"\A(?:{FIELD_PATTERN}\|)*+{QUOTED_FIELD_PREFIX}\z"
_ENDS_PROPERLY = rf"\A(?:{FIELD_PATTERN}\|)*+{FIELD_PATTERN}\r?\z"


def read_records(
    spark: SparkSession, folder: str, entity: str, terminator: str | None = None
) -> DataFrame:
    """Read an entity's records as `record_id` and `payload`; empty if the entity has no files.

    Files are read as numbered if `terminator` is given. Otherwise they are read as plain, and a
    record's ID is the 1-based number of its first line, counted across all files in name order. A
    byte order mark at the start of a file is stripped.
    """
    paths = _resolve_entity_paths(spark, folder, entity)
    if not paths:
        return empty_table(spark, RECORDS)
    if terminator is None:
        return _read_plain_records(spark, paths)
    parts = split("value", r"\|", 2)
    return spark.read.text(paths, lineSep=terminator).select(
        parse_integer(parts[0], ID).alias("record_id"),
        coalesce(get(parts, 1), lit("")).alias("payload"),
    )


def parse_records(rows: DataFrame, entity: str, dialect: Dialect) -> DataFrame:
    """Add `well_formed` and the entity's typed columns, which are null for malformed payloads."""
    payload = col("payload")
    raw_fields = col("_pieces")
    valid_fields = when(records.is_well_formed(payload, raw_fields, entity), raw_fields)
    split_df = rows.withColumn(
        "_pieces", with_pushdown_barrier(records.split_fields(payload))
    )
    return split_df.withColumn("_fields", with_pushdown_barrier(valid_fields)).select(
        *rows.columns,
        col("_fields").isNotNull().alias("well_formed"),
        *records.typed_fields(col("_fields"), entity, dialect),
    )


def format_records(rows: DataFrame, entity: str, dialect: Dialect) -> DataFrame:
    """Serialize each typed row to a `payload` string, using null markers for missing values."""
    return rows.select(records.format_record(entity, dialect).alias("payload"))


def _resolve_entity_paths(spark: SparkSession, folder: str, entity: str) -> list[str]:
    """Return the current export's paths if this package wrote it, else the entity's subfolder."""
    warehouse = Warehouse(spark, folder)
    if entity in warehouse:
        return warehouse.paths(entity)
    if not warehouse.folder.has(""):
        raise FileNotFoundError(folder)
    return [f"{warehouse.folder.uri}/{entity}"] if warehouse.folder.has(entity) else []


def _read_plain_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read plain files. Most records are a single line, so only multiline records are grouped."""
    lines = _read_numbered_lines(spark, paths)
    span_line_no = explode(sequence("first", "last")).alias("line_no")
    joined = lines.join(
        materialize(_spans(lines).select("first", span_line_no)), "line_no", "left"
    )
    single_line = joined.where(isnull("first")).select("line_no", "value")
    sorted_lines = sort_array(collect_list(struct("line_no", "value")))["value"]
    multiline = (
        joined.where(all_present("first"))
        .groupBy("first")
        .agg(array_join(sorted_lines, "\n"))
    )
    combined = single_line.union(multiline).select(
        "line_no", regexp_replace("value", r"\r\z", "")
    )
    return combined.toDF(*RECORDS.names).where(col("payload") != "")


def _read_numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each line's `file`, `line_no` and `value`, along with its quote-state flags.

    `is_stop` marks a boundary line: one that can't continue an open quoted field and validly end
    inside quotes. `opens` is true if the line leaves a quote open when parsed from outside quotes.
    `closes` is true if it ends the record when parsed from inside quotes.

    Files of any size are read in parallel splits. The global window has only one row per split.
    """
    line = col("value")
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    is_odd = quote_count % 2 == 1
    quote_prefixed = concat(lit('"'), line)
    lines = materialize(
        spark.read.text(paths, lineSep="\n").select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("row"),
            line,
            (is_odd | (quote_count > 0) & ~quote_prefixed.rlike(_ENDS_IN_QUOTES)).alias(
                "is_stop"
            ),
            (is_odd & line.rlike(_ENDS_IN_QUOTES)).alias("opens"),
            (is_odd & quote_prefixed.rlike(_ENDS_PROPERLY)).alias("closes"),
        )
    )
    decoded_path = url_decode(replace("file", lit("+"), lit("%2B")))
    last_line_no = F.sum(count("*")).over(Window.orderBy(decoded_path, "split"))
    offsets = lines.groupBy("file", "split").agg(
        (last_line_no - F.max("row")).alias("shift")
    )
    with_offsets = lines.join(materialize(offsets), ["file", "split"])
    return with_offsets.withColumn("line_no", col("row") + col("shift"))


def _spans(lines: DataFrame) -> DataFrame:
    """Return the `first` and `last` line number of each multiline record.

    An open quote is resolved solely by the next boundary line (`is_stop`), which may be in another
    split. A boundary line can be valid both as the end of one record and as the start of another,
    but can serve as only one. In a chain of such lines, every second span is therefore a record.
    """
    boundaries = lines.where("is_stop").select("file", "line_no", "opens", "closes")
    lookback_aggs = {
        "first": running.latest(col("line_no")),
        "was_open": running.latest(col("opens")),
        "stop_no": running.total(lit(1)),
    }
    closes_previous = null_as_false(col("was_open") & col("closes"))
    with_previous = running.with_earlier(boundaries, "file", ["line_no"], lookback_aggs)
    chains = materialize(with_previous.where(closes_previous | col("opens")))
    chain_start_agg = {"head": running.greatest(when(~closes_previous, col("stop_no")))}
    return (
        running.with_earlier(chains, "file", ["line_no"], chain_start_agg)
        .where(closes_previous & ((col("stop_no") - col("head")) % 2 == 1))
        .select("first", col("line_no").alias("last"))
    )
