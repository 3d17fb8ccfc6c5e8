"""Queries that run each corpus operator with production parameters on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from hailmark.llm.decontamination import find_contamination
from hailmark.llm.frames import text_of
from hailmark.llm.language import identify_language, train_language_model
from hailmark.llm.licenses import scan_licenses
from hailmark.llm.packing import pack_documents
from hailmark.llm.repetition import judge_repetition
from hailmark.llm.simhash import near_duplicate_groups
from hailmark.llm.substrings import remove_repeated_passages
from hailmark.llm.token_counts import count_tokens
from hailmark.llm.toxicity import learn_lexicon, score_toxicity
from hailmark.llm.vocabulary import resolve_tokenizer_path
from hailmark.llm.warc import build_page_records, read_pages, sha1_base32, write_warc
from hailmark.runtime import new_workspace_path
from hailmark.sources.tables import table_path

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `pages` table."""
    return spark.read.parquet(table_path(data_dir, name))


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack `docs` with the production tokenizer and add the CRC-32 of each piece's token ids."""
    pieces = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
        "token_ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in cost-balanced sequences of 4,096 tokens."""
    return training_pieces(_texts(spark, data_dir)).drop("token_ids")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    fingerprint = lower(lpad(F.hex("simhash"), 16, "0")).alias("fingerprint")
    groups = near_duplicate_groups(_texts(spark, data_dir))
    return groups.select("doc_id", fingerprint, "component_id")


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents, returning word counts and a hash of the rest."""
    normalised_text = trim(regexp_replace(text_of(), r"[ \t-\r]{2,}|[\t-\r]", " "))
    return remove_repeated_passages(_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, with each notice's span and diff against its template."""
    return scan_licenses(_texts(spark, data_dir)).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    model = train_language_model(docs.filter(~held_out))
    predictions = identify_language(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filters."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    metrics = judge_repetition(_texts(spark, data_dir))
    ratio_cols = [name for name in metrics.columns if name.endswith("_share")]
    return metrics.select("doc_id", *count_cols, "base_failed", "kept", *ratio_cols)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels from lexicon training."""
    docs = _texts(spark, data_dir)
    held_out = _assign_fold(5) == 0
    lexicon = learn_lexicon(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scores = score_toxicity(docs, lexicon)
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, using revisit records for duplicate payloads, and read them back."""
    archive_dir = new_workspace_path(spark, "archives")
    write_warc(
        build_page_records(read_corpus_table(spark, data_dir, "pages")), archive_dir
    )
    payload_size = length("payload").cast("long").alias("payload_bytes")
    pages = read_pages(
        spark,
        archive_dir,
        payload_size,
        sha1_base32(col("payload")).alias("payload_digest"),
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination by matching words and benchmark items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("hit_items").cast("long").alias("n_items"),
        sha2(array_join("hit_items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging those over the 1,024-token context limit."""
    token_counts = count_tokens(
        _texts(spark, data_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return token_counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
