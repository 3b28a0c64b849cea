"""Queries that run each text operator with its production parameters on a full table in a data directory."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    octet_length,
    sha1,
)

from tillstar.llm.archive import Archive
from tillstar.llm.decontamination import find_leaks, split_benchmark_items
from tillstar.llm.exact_dedup import find_exact_duplicate_groups
from tillstar.llm.inputs import read_corpus
from tillstar.llm.language_id import identify_languages, train_language_profiles
from tillstar.llm.licenses import scan_licenses, train_license_classifier
from tillstar.llm.lm_scoring import score_documents
from tillstar.llm.main_text import extract_main_text
from tillstar.llm.packing import read_sequences, write_buckets
from tillstar.llm.simhash import find_near_duplicate_groups
from tillstar.llm.subwords import SubwordEncoder
from tillstar.llm.token_counts import TokenLedger
from tillstar.llm.warc import sha1_to_base32, build_response_records, extract_warc_field
from tillstar.sources.scratch import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document that contains a benchmark item, with the item and how much of it is there."""
    return find_leaks(
        read_corpus(spark, data_dir, "documents"),
        split_benchmark_items(read_corpus(spark, data_dir, "benchmark")),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text, ignoring whitespace."""
    return find_exact_duplicate_groups(read_corpus(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the license families that each document declares."""
    documents = read_corpus(spark, data_dir, "documents")
    return scan_licenses(documents, train_license_classifier(documents))


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit all documents to a new token ledger and return totals by source, language and tokenizer version."""
    ledger = TokenLedger(spark, new_scratch_path(spark, "token_ledger"))
    ledger.commit(
        "first load",
        [SubwordEncoder.named(TOKENIZER_FILE)],
        read_corpus(spark, data_dir, "documents"),
    )
    return ledger.totals()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all documents into token chunks with power-of-two lengths and list the chunks."""
    return pack_and_list_chunks(
        read_corpus(spark, data_dir, "documents"), new_scratch_path(spark, "buckets")
    )


def pack_and_list_chunks(documents: DataFrame, output_dir: str) -> DataFrame:
    """Write the documents' buckets to a new ``output_dir`` and list the chunks with a checksum of their token ids."""
    write_buckets(
        documents, output_dir, SubwordEncoder.named(TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    return read_sequences(documents.sparkSession, output_dir).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
        "batch",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record, then restore the records and return their metadata."""
    records = build_response_records(
        read_corpus(spark, data_dir, "pages"), datetime.now(timezone.utc)
    )
    archive = Archive(spark, new_scratch_path(spark, "archive")).add("pages", records)
    restored = archive.restore(archive.deduplicated_headers()).withColumn(
        "sha1", sha1("payload")
    )
    return restored.select(
        col("record_id").alias("page_id"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha1_to_base32(col("sha1")).alias("payload_digest"),
        extract_warc_field("header", "WARC-Type").alias("record_type"),
        "refers_to",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on three quarters of the documents."""
    documents = read_corpus(spark, data_dir, "documents")
    held_out = _is_held_out(folds=4)
    predictions = identify_languages(
        documents, train_language_profiles(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"))
    texts = extracted.select("page_id", "url", array_join("blocks", " ").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with an attention model and a word baseline, both trained on 6/7 of the documents."""
    documents = read_corpus(spark, data_dir, "documents")
    return score_documents(
        documents, _is_held_out(folds=7), SubwordEncoder.named(TOKENIZER_FILE)
    )


def _is_held_out(folds: int) -> Column:
    """Flag one of ``folds`` folds as held out, using a CRC32 of the id so other tools can reproduce the split."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2)
