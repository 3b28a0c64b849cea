"""Build training sequences from raw documents: language ID, exact and near deduplication, decontamination, packing.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
only filter rows, preserving any extra columns. Texts are never truncated, rows are not dropped for having a null
id or label, and an empty input gives an empty output. Duplicate rows are kept or dropped together, except that
deduplication retains only one of them.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillstar.llm.decontamination import drop_contaminated, split_benchmark_items
from tillstar.llm.exact_dedup import drop_exact_duplicates
from tillstar.llm.inputs import read_corpus
from tillstar.llm.language_id import filter_by_language, train_language_profiles
from tillstar.llm.queries import pack_and_list_chunks
from tillstar.llm.simhash import drop_near_duplicates
from tillstar.session import build_session
from tillstar.sources.scratch import new_scratch_path
from tillstar.sources.table import Table


def identified_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language profiles on the labelled documents and keep the texts that match one of them.

    Null texts and texts with no letters are dropped. If no document has a label, all rows are dropped.
    """
    return filter_by_language(docs, train_language_profiles(docs))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping one row per group: the longest text, then the smallest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of SimHash near-duplicates. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(
        docs, split_benchmark_items(read_corpus(spark, sf_dir, "benchmark"))
    )


def packed(
    spark: SparkSession, docs: DataFrame, sf_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Pack the documents and return their chunks, with the ``folder`` that ``read_sequences`` loads token ids from."""
    output_dir = (
        f"{work_dir}/buckets/{uuid.uuid4().hex}"
        if work_dir
        else new_scratch_path(spark, "buckets")
    )
    return pack_and_list_chunks(docs, output_dir).withColumn("folder", lit(output_dir))


STAGES = [
    ("language_id", identified_language),
    ("exact_dedup", without_copies),
    ("simhash_near_dedup", without_near_copies),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output as Parquet.

    Stage outputs and packed token ids are written to ``work_dir``, which defaults to a new scratch directory.
    A rerun with the same directories resumes after the last completed stage; a different ``sf_dir`` starts over.
    """
    work_dir = work_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_table = Table(spark, f"{work_dir}/{name}")
        if stage_table.progress().get("data_dir") != sf_dir:
            options = {"work_dir": work_dir} if stage is packed else {}
            stage_table.replace(stage(spark, docs, sf_dir, **options), data_dir=sf_dir)
        docs = stage_table.read()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("work_dir", help="where the stages keep their results")
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.work_dir).groupBy(
        "folder", "length"
    ).count().show(truncate=False)
