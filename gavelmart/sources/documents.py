"""Auction documents: JSON files that each hold one object with an `Items` array of listings.

Files are read whole and parsed with an explicit schema. Unlike Spark's JSON source, this accepts or
rejects each file as a unit, so a truncated file never contributes a partial set of listings.
"""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    forall,
    from_json,
    get,
    lit,
    posexplode,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StructType

from gavelmart.functions.parsing import with_pushdown_barrier, parse_integer
from gavelmart.schemas import ID, TEXT, build_struct
from gavelmart.sources.files import (
    Folder,
    resolve_arrow_filesystem,
    get_input_size_bytes,
    list_scan_files,
)
from gavelmart.sources.scratch import materialize

# A folder path, or a DataFrame of `file_name` and `body` when there are too many files to list.
DocumentSource = str | DataFrame

# Spark's readers skip file names starting with a dot or an underscore, so those are read separately.
DOCUMENT_GLOB = "[!._]*.json"
HIDDEN_DOCUMENT_GLOB = "[._]*.json"

_BYTES_PER_TASK = 32 * 2**20

BIDDER_SCHEMA = build_struct(UserID=TEXT, Rating=TEXT, Location=TEXT, Country=TEXT)
LISTING_SCHEMA = build_struct(
    ItemID=TEXT,
    Name=TEXT,
    Category=ArrayType(TEXT),
    Currently=TEXT,
    Buy_Price=TEXT,
    First_Bid=TEXT,
    Number_of_Bids=TEXT,
    Bids=ArrayType(
        build_struct(Bid=build_struct(Bidder=BIDDER_SCHEMA, Time=TEXT, Amount=TEXT))
    ),
    Location=TEXT,
    Country=TEXT,
    Started=TEXT,
    Ends=TEXT,
    Seller=build_struct(UserID=TEXT, Rating=TEXT),
    Description=TEXT,
)

_JSON_STRING_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_misshapen",
}


@dataclass(frozen=True)
class DocumentBatch:
    """The listings and unreadable files from a batch of documents that is parsed only once."""

    listings: DataFrame
    unreadable_files: DataFrame


def read_document_batch(spark: SparkSession, source: DocumentSource) -> DocumentBatch:
    """Parse the `.json` documents and materialize the result so several outputs can reuse it."""
    if isinstance(source, DataFrame):
        return build_document_batch(materialize(parse_documents(source)))
    files_df = spark.read.text(source, wholetext=True, pathGlobFilter=DOCUMENT_GLOB)
    hidden_paths_df = list_hidden_paths(spark, source)
    visible_df = _select_name_and_body(files_df)
    parsed_df = parse_files(
        visible_df
        if hidden_paths_df is None
        else visible_df.union(read_documents_by_path(hidden_paths_df))
    )
    return build_document_batch(parsed_df, list_scan_files(files_df))


def build_document_batch(
    parsed_df: DataFrame, paths_df: DataFrame | None = None
) -> DocumentBatch:
    """Build a batch from parsed documents, reporting files in `paths_df` with no row as empty."""
    unreadable_df = get_corrupt_documents(parsed_df)
    if paths_df is not None:
        empty_files_df = paths_df.select(_decode_file_name("path")).exceptAll(
            parsed_df.select("file_name")
        )
        unreadable_df = unreadable_df.union(
            empty_files_df.withColumn("reason", lit("empty"))
        )
    return DocumentBatch(explode_listings(parsed_df), unreadable_df)


def list_hidden_paths(spark: SparkSession, folder: str) -> DataFrame | None:
    """Return the `path` of each hidden document that Spark skips, or None if there are none."""
    paths = Folder(spark, folder).paths_named(HIDDEN_DOCUMENT_GLOB)
    return spark.createDataFrame(pa.table({"path": paths})) if paths else None


def read_documents_by_path(paths_df: DataFrame) -> DataFrame:
    """Read the file at each `path` on the executors and return its `file_name` and `body`."""

    def read_file(path: str) -> bytes:
        filesystem, fs_path = resolve_arrow_filesystem(path)
        with filesystem.open_input_stream(fs_path, compression=None) as stream:
            return stream.read()

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                file_name = path.rpartition("/")[2]
                yield pa.record_batch(
                    {"file_name": [file_name], "body": [read_file(path)]}
                )

    files_df = paths_df.repartition("path").mapInArrow(
        read_batches, "file_name string, body binary"
    )
    return files_df.withColumn("body", col("body").cast(TEXT))


def read_document_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int = 100_000
) -> DataFrame:
    """Return a stream of `file_name` and `body` for the `.json` files that land in a folder."""
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
    return _select_name_and_body(
        reader.text(folder, wholetext=True, pathGlobFilter=DOCUMENT_GLOB)
    )


def parse_files(documents_df: DataFrame) -> DataFrame:
    """Apply `parse_documents` to documents read directly from files and materialize the result."""
    # Coalesce because Spark packs only a few dozen files into a task, however small they are.
    parallelism = documents_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, min(get_input_size_bytes(documents_df) // _BYTES_PER_TASK, 2**20)
    )
    return materialize(parse_documents(documents_df).coalesce(num_partitions))


def parse_documents(documents_df: DataFrame) -> DataFrame:
    """Return each `file_name` with its `status` (skipped, broken or read) and, if read, its `items`.

    A body is valid if it is exactly one JSON object that matches the schema and has string leaves.
    """
    # Spark's parser stops after the first value. To detect trailing content, wrap the body in an
    # array followed by a sentinel, which is the second element only if the body is a single value.
    # The keys are random so that a body cannot forge them.
    wrapper_key, sentinel_key = (f"key_{uuid.uuid4().hex}" for _ in range(2))
    document_schema = build_struct(
        Items=ArrayType(LISTING_SCHEMA), **{sentinel_key: TEXT}
    )
    envelope_schema = build_struct(
        **{wrapper_key: ArrayType(document_schema)}, _misshapen=TEXT
    )
    is_json = col("file_name").like("_%.json")
    body = col("body")
    wrapped_body = concat(
        lit(f'{{"{wrapper_key}": ['), body, lit(f', {{"{sentinel_key}": ""}}]}}')
    )
    candidate_json = when(is_json & _has_string_leaves(body), wrapped_body)
    envelope = from_json(candidate_json, envelope_schema, _STRICT_JSON_OPTIONS)
    envelopes_df = documents_df.select(
        "file_name", with_pushdown_barrier(envelope).alias("envelope")
    )
    envelopes_df = envelopes_df.select("file_name", "envelope.*")
    items = get(wrapper_key, 0)["Items"]
    is_complete = (
        col("_misshapen").isNull() & get(wrapper_key, 1)[sentinel_key].isNotNull()
    )
    is_valid = is_complete & items.isNotNull()
    return envelopes_df.select(
        "file_name",
        when(~is_json, "skipped")
        .when(is_valid, "read")
        .otherwise("broken")
        .alias("status"),
        when(is_valid, items).alias("items"),
    )


def explode_listings(parsed_df: DataFrame) -> DataFrame:
    """Return one row per listing with its file, 1-based position, typed `item_id` and raw fields."""
    exploded_df = parsed_df.select(
        "file_name", posexplode("items").alias("position", "listing")
    )
    return exploded_df.where(col("listing").isNotNull()).select(
        "file_name",
        (col("position") + 1).alias("listing_no"),
        parse_integer(col("listing.ItemID"), ID).alias("item_id"),
        "listing.*",
    )


def get_corrupt_documents(parsed_df: DataFrame) -> DataFrame:
    """Return the `.json` files to quarantine because they are not a single valid document."""
    return parsed_df.where(col("status") == "broken").select(
        "file_name", col("status").alias("reason")
    )


def _has_string_leaves(body: Column) -> Column:
    """Check that no listing leaf is a non-string value, which Spark would coerce to a string.

    A regex prefilter limits the exact check to suspect bodies. That check blanks out string values
    and parses the result with binary leaf types, which accept only JSON strings.
    """
    leaf_names_pattern = "|".join(
        sorted(set(re.findall(r"(\w+):string", LISTING_SCHEMA.simpleString())))
    )
    string_array_pattern = rf'(?:\s*+(?:"{_JSON_STRING_PATTERN}"|null|,))*+\s*+\]'
    escaped_letter_pattern = "u00[4-7]"
    suspect_pattern = (
        rf'["\\](?:(?=\w++"\s*+:\s*+[^"n])'
        rf'(?:(?:{leaf_names_pattern})"|Category"\s*+:\s*+\[(?!{string_array_pattern}))|{escaped_letter_pattern})'
    )
    blanked_body = regexp_replace(
        body, rf'("{_JSON_STRING_PATTERN}"\s*+:)|("){_JSON_STRING_PATTERN}(")', "$1$2$3"
    )
    schema = build_struct(
        Items=_with_binary_leaves(ArrayType(LISTING_SCHEMA)), _misshapen=TEXT
    )
    # Wrap in an array: selecting the field directly would let Spark prune the others from parsing.
    parsed = array(from_json(blanked_body, schema, _STRICT_JSON_OPTIONS))
    return ~body.rlike(suspect_pattern) | forall(
        parsed, lambda result: result["_misshapen"].isNull()
    )


def _with_binary_leaves(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_binary_leaves(data_type.elementType))
    if isinstance(data_type, StructType):
        return build_struct(
            **{field.name: _with_binary_leaves(field.dataType) for field in data_type}
        )
    return BinaryType()


def _select_name_and_body(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        _decode_file_name("_metadata.file_name"), col("value").alias("body")
    )


def _decode_file_name(uri_col: str) -> Column:
    # A plus sign is literal in a URI path, but `url_decode` (form decoding) would make it a space.
    encoded = replace(substring_index(uri_col, "/", -1), lit("+"), lit("%2B"))
    return url_decode(encoded).alias("file_name")
