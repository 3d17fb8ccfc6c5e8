"""Helpers for building small test corpora. All text in this directory is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words",
    "ÉCOLE Straße İstanbul ΣΊΣΥΦΟΣ e\u0301",
    "no\u00a0break\u2003space\u0085and\x1fothers \u3000 \u180e x",
    "nul\x00byte and 😀 日本語のテキスト",
    "it's <|endoftext|> we'll  <|startoftext|>.\n\n  x  ",
    "same line\r\nsame line\r\nsame line\n\n\n \n \nsame line",
    "#*$%&|<> 12345 ... !?",
    "x" * 70_000,
]


def words_of(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, vocabulary: int = 10**6) -> str:
    """Generate random words; different seeds share no passage unless the vocabulary is tiny."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def documents(spark: SparkSession, rows: Iterable[tuple], parts: int = 3) -> DataFrame:
    """Create a DataFrame with `parts` partitions from `(doc_id, text)` tuples."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(parts)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return documents(spark, enumerate(texts))


def column(df: DataFrame, name: str) -> list:
    """Collect the values of one column, ordered by `doc_id`."""
    return df.select("doc_id", name).toArrow().sort_by("doc_id")[1].to_pylist()


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the selected columns and count the occurrences of each row."""
    return Counter(map(tuple, df.select(*columns).collect()))


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read all rows of a sample table without Spark."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def write_corpus(
    data_dir: Path, texts: Iterable[str | None], items: Iterable[str | None]
) -> str:
    """Write the documents and benchmark tables to `data_dir` and return its path."""
    for name, id_col, values in (
        ("documents", "doc_id", texts),
        ("benchmark", "item_id", items),
    ):
        values = pa.array(values, pa.string())
        table = pa.table(
            {id_col: pa.array(range(len(values)), pa.int64()), "text": values}
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the documents and benchmark tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))
