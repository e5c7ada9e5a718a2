"""Pipe-delimited auction records: the two dialects, and expressions to format and parse them.

Spark's CSV reader silently repairs malformed quoting and doesn't expose a valid record's raw text.
Loads must reject malformed quoting and order by the raw text, so fields are split with column
expressions instead.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    size,
    substring,
    when,
)
from pyspark.sql.types import StructField, StructType

from gavelmart.functions.parsing import parse_amount, parse_integer, parse_iso_time
from gavelmart.functions.times import format_iso_time
from gavelmart.schemas import AUCTIONS, ENTITY_TABLES, MONEY, TABLE_SCHEMAS, TEXT, TIME

# Possessive quantifiers keep Java's regex engine from recursing on very long fields.
QUOTED_FIELD_PREFIX = r'"[^"]*+(?:""[^"]*+)*+'
FIELD_PATTERN = rf'(?:{QUOTED_FIELD_PREFIX}"|[^"|\r\n]*+)'

_NULL_MARKER_COLUMNS = ("description", "user_location", "country")


@dataclass(frozen=True)
class Dialect:
    """A record format: the field order of each entity and the null markers."""

    name: str
    fields: Mapping[str, list[str]]
    no_price: str
    no_price_form: str
    no_text: str


V1 = Dialect(
    name="v1",
    fields={
        "item": AUCTIONS.names,
        "category": ["item_id", "category"],
        "bid": ["item_id", "user_id", "bid_time", "amount"],
        "user": ["user_id", "user_location", "country", "rating"],
    },
    no_price="None",
    no_price_form="None",
    no_text="None",
)
V2 = Dialect(
    name="v2",
    fields={
        "item": AUCTIONS.names,
        "category": ["item_id", "category"],
        "bid": ["item_id", "user_id", "amount", "bid_time"],
        "user": ["user_id", "rating", "user_location", "country"],
    },
    no_price="-999",
    no_price_form=r"-999(?:\.0*)?",
    no_text="empty",
)
DIALECTS = {dialect.name: dialect for dialect in (V1, V2)}


def get_dialect(name: str) -> Dialect:
    """Look up a dialect by name (`v1` or `v2`)."""
    if name not in DIALECTS:
        raise ValueError(f"unknown dialect {name!r}; choose from {sorted(DIALECTS)}")
    return DIALECTS[name]


def entity_schema(entity: str) -> StructType:
    """Return the schema of an entity: item, category, bid or user."""
    return TABLE_SCHEMAS[ENTITY_TABLES[entity]]


def format_record(entity: str, dialect: Dialect) -> Column:
    """Serialize an entity's columns to one record, quoting text and timestamps but not numbers."""
    schema = entity_schema(entity)
    fields = [_format_field(schema[name], dialect) for name in dialect.fields[entity]]
    return concat_ws("|", *fields)


def split_fields(payload: Column) -> Column:
    """Split a record into raw fields, keeping quotes and stopping at the first malformed field."""
    return regexp_extract_all(
        concat(payload, lit("|")), lit(rf"\G({FIELD_PATTERN})\|"), 1
    )


def is_well_formed(payload: Column, fields: Column, entity: str) -> Column:
    """Check that the split fields cover the whole record and match the entity's field count."""
    return (size(fields) == len(entity_schema(entity))) & (
        array_join(fields, "|") == payload
    )


def typed_fields(fields: Column, entity: str, dialect: Dialect) -> list[Column]:
    """Parse fields by position into typed columns. Null markers and invalid values become null."""
    field_order = dialect.fields[entity]
    return [
        _parse_field(
            get(fields, field_order.index(column.name)), column, dialect
        ).alias(column.name)
        for column in entity_schema(entity)
    ]


def _format_field(column: StructField, dialect: Dialect) -> Column:
    value = col(column.name)
    text = format_iso_time(value) if column.dataType == TIME else value.cast("string")
    if column.name in _NULL_MARKER_COLUMNS:
        text = coalesce(text, lit(dialect.no_text))
    if column.dataType in (TEXT, TIME):
        text = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return coalesce(text, lit(dialect.no_price if column.name == "buy_price" else ""))


def _parse_field(field: Column, column: StructField, dialect: Dialect) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    text = when(field.startswith('"'), unquoted).when(field != "", field)
    if column.name in _NULL_MARKER_COLUMNS:
        return nullif(text, lit(dialect.no_text))
    if column.name == "buy_price":
        return when(~text.rlike(rf"\A{dialect.no_price_form}\z"), parse_amount(text))
    if column.dataType == TEXT:
        return text
    if column.dataType == MONEY:
        return parse_amount(text)
    if column.dataType == TIME:
        return parse_iso_time(text)
    return parse_integer(text, column.dataType)
