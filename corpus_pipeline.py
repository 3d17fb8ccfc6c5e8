"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

DATA_DIR contains `documents.parquet` and `benchmark.parquet`. Each stage reads the previous stage's
output from a Parquet table in shared storage, so losing an executor never recomputes earlier stages.
The first four stages preserve the input columns, whatever their names. Empty input gives empty output.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from hailmark.llm.decontamination import find_contamination
from hailmark.llm.frames import store
from hailmark.llm.queries import read_corpus_table, training_pieces
from hailmark.llm.repetition import judge_repetition
from hailmark.llm.simhash import drop_near_duplicates
from hailmark.llm.substrings import remove_repeated_passages
from hailmark.session import build_session


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the repetition rules, including those with null or empty text."""
    return (
        judge_repetition(_nest_columns(docs)).filter("kept").transform(_unnest_columns)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also appear in a document with a smaller id.

    Documents that lose every word are dropped, and `n_chars` is recomputed for modified text.
    All other rows, including those with null text, are unchanged.
    """
    is_modified = col("n_removed") > 0
    deduplicated = remove_repeated_passages(_nest_columns(docs))
    deduplicated = deduplicated.filter(
        ~is_modified | (col("n_removed") < col("n_words"))
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(is_modified, length).otherwise(col("row.n_chars"))
        deduplicated = deduplicated.withColumn(
            "row", col("row").withField("n_chars", n_chars)
        )
    return _unnest_columns(deduplicated)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with a benchmark item. Null texts are kept."""
    flagged = find_contamination(
        _nest_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter(~col("contaminated")).transform(_unnest_columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokens into sequences and return one row per piece. Null text is treated as empty."""
    return training_pieces(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", drop_repetitive),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory and return the packed pieces."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Keep `doc_id` and `text`, and nest the rest in `row` so operators cannot overwrite them."""
    row = struct("*").withField("text", lit(""))
    return docs.select("doc_id", "text", row.alias("row"))


def _unnest_columns(rows: DataFrame) -> DataFrame:
    return rows.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
