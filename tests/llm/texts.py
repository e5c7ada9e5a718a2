"""Synthetic text, edge-case rows and reference helpers for the corpus tests."""

import random
import re
from collections import defaultdict
from collections.abc import Hashable, Iterable

import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gavelmart.llm.corpus import DOCUMENTS_SCHEMA
from tests.support import to_arrow_table, assert_matches_sql, database, table

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za ön ße ña çu".split()

# Names that the operators use for their intermediate and output columns.
_CLASHING_COLUMNS = (
    "doc_rank doc_hash node size rank rows host kept count component lines spans units place"
    " column_0 key_0 copies copy shard slot row_number score ids decoded fingerprint labels"
    " removed_lines removed_spans removed_passages n_words _route a.b"
).split()


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate one line of synthetic words. Different seeds produce almost no overlap."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(_SYLLABLES, k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blank and huge texts, duplicate IDs and rows, and unusual characters."""
    duplicate_row = (9004, generate_text(9004), "en", "a", 1)
    return [
        (9000, None, None, None, None),
        (9001, "", "en", "a", 0),
        (9002, " \t\r\n\x0b\x0c\n", "en", "b", 7),
        (None, generate_text(9003), "en", "b", None),
        (None, generate_text(9103), None, None, None),
        duplicate_row,
        duplicate_row,
        (9005, generate_text(9005), "en", "a", 1),
        (9005, generate_text(9006), "de", "", 1),
        (
            9007,
            "\n".join(generate_text(10_000 + line, 100) for line in range(300)),
            "en",
            "b",
            1,
        ),
        (9008, "x" * 200_000, "en", "b", 1),
        (9009, "İ ΣΑΣ é   \u0085\x1c\x00 😀👍🏽 漢字かな K\r\nend\n", "xx", "é", 1),
        (-(2**63), "one", "en", "a", 3),
        (2**63 - 1, "Two words", "en", "a", 9),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame. Rows may omit trailing columns."""
    return table(spark, DOCUMENTS_SCHEMA, list(rows)).repartition(3)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add dummy columns whose names collide with those the operators use."""
    return docs.withColumns(dict.fromkeys(_CLASHING_COLUMNS, lit("extra")))


def write_documents(data_dir, rows: Iterable[tuple]) -> str:
    """Write the rows to `documents.parquet` in `data_dir` and return the directory path."""
    pq.write_table(
        to_arrow_table(DOCUMENTS_SCHEMA, list(rows)), data_dir / "documents.parquet"
    )
    return str(data_dir)


def read_document_rows(data_dir: str) -> list[tuple]:
    """Read all rows of the documents table in `data_dir`."""
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return [tuple(row.values()) for row in rows]


def assert_matches_corpus_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a result matches a DuckDB query over the documents table in `data_dir`."""
    create_view_sql = (
        f"CREATE OR REPLACE VIEW documents AS FROM '{data_dir}/documents.parquet'"
    )
    database(data_dir).execute(create_view_sql)
    assert_matches_sql(result, data_dir, sql)


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to the set of nodes in its connected component."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    components = {}
    for node in nodes:
        if node not in components:
            visited, frontier = {node}, {node}
            while (
                frontier := set().union(*(neighbours[current] for current in frontier))
                - visited
            ):
                visited |= frontier
            components |= dict.fromkeys(visited, frozenset(visited))
    return components


def reference_xxhash64(*fields: tuple[int, int]) -> int:
    """Compute Spark's `xxhash64`, unsigned, over integers given as (value, byte width) pairs."""
    state = 42
    for value, num_bytes in fields:
        state = xxhash.xxh64_intdigest(
            value.to_bytes(num_bytes, "little", signed=True), state
        )
    return state
