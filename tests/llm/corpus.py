"""Helpers for building small test corpora. All words, texts and addresses are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate, product
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

DOCUMENT_SCHEMA = "doc_id bigint, text string"
_SYLLABLES = "ka lo mi nu pe ra so tü ve zi ba do".split()
WORDS = [
    "".join(parts)
    for size in (1, 2, 3, 4)
    for parts in product(_SYLLABLES, repeat=size)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(3, len(WORDS) + 3)))
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """key row id ids tie bytes part score count rank label node group first span lines
    removed n_removed host path page digest payload shard task dimensions token stays""".split()


def random_text(rng: Random, num_words: int) -> str:
    return " ".join(rng.choices(WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words))


def mutate_text(rng: Random, text: str, num_changes: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = rng.choice(WORDS[200:])
    return " ".join(words)


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank and huge texts; null, reused and extreme ids; a duplicate row."""
    rng = Random(9)
    duplicate_row = (-7, random_text(rng, 30))
    return [
        (-1, None),
        (-2, ""),
        (-3, " \n\t\r\n\x0b "),
        (-4, random_text(rng, 40_000)),
        (-5, "x" * 20_000),
        (-6, "Ünï\x00code 😀\xa0ÀB aB <|endoftext|> it's"),
        duplicate_row,
        duplicate_row,
        (-8, random_text(rng, 20)),
        (-8, random_text(rng, 25)),
        (None, random_text(rng, 22)),
        (None, None),
        (-(2**63), "first"),
        (2**63 - 1, "last"),
    ]


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def with_extra_columns(rows: DataFrame) -> DataFrame:
    """Add columns with conflicting or dotted names that the operators must tolerate."""
    return rows.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMN_NAMES, "odd.name")}
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return with_extra_columns(table(spark, DOCUMENT_SCHEMA, rows))


def run_sql_on_pages(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
        return connection.sql(statement).to_arrow_table()
