"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfrank.scratch import create_summary_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Syllables for each synthetic language.
SYLLABLES = {
    "xa": ["the", "ing", "wh", "ou", "sh", "ed", "ly", "an"],
    "xb": ["sch", "ein", "ü", "tz", "ge", "ung", "ß", "an"],
    "xc": ["eau", "ç", "oi", "é", "que", "ment", "ou", "la"],
}
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "carried key node winner identity place draw tilt _salt _id _row a.b".split()
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÉCOLE École école İstanbul ΟΔΟΣ ſ K",
    "café ́x \xa0nbsp em　wide \x1c\x1f\x85᠎​ end ",
    "日本語のテキスト 😀 👩‍👩‍👧 \U0001d400\U0001d7d8 \U0010ffff\x00",
    "it's I'LL we'Re 'tis'' 12,345.6 ½²  two  spaces   \n\n\n tab\tend\n",
    "a<|endoftext|>b <|endoftext|> <|ENDOFTEXT|> <|startoftext|>.<|endoftext|",
    "1234 !!! ...",
]


def generate_text(seed: int, n_words: int, language: str = "xa") -> str:
    """Generate reproducible random text in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) rows."""
    padded_rows = ((*row, "xa", "web")[:4] for row in rows)
    return create_summary_df(
        spark,
        [(*row, row[1] and len(row[1]) or None) for row in padded_rows],
        DOCUMENTS_SCHEMA,
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows with edge-case and very long texts, nulls in every column, a duplicate row and a duplicate ID."""
    rows = [(doc_id, text, "xa", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate_row = (21, generate_text(2, 60), "xa", "books")
    return [
        *rows,
        (20, generate_text(1, 30_000), "xa", "web"),
        duplicate_row,
        duplicate_row,
        (21, generate_text(3, 40, "xb"), "xb", None),
        (None, generate_text(4, 50, "xc"), None, "books"),
        (None, None, None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of ``CONFLICTING_COLUMN_NAMES``, with the column name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def assert_preserves_conflicting_columns(rows: Iterable) -> None:
    """Assert that the columns added by :func:`with_conflicting_columns` are unchanged in every row."""
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    """Read the rows of a sample table without using Spark."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def fetch_duckdb_rows(sql: str, **tables: DataFrame) -> list[tuple]:
    """Run a DuckDB query against the given DataFrames and return its rows."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
