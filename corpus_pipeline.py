"""Turn raw documents into packed training sequences: quality filtering, exact and near dedup, PII masking, packing.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Its result is written to
Parquet and read back, so losing an executor recomputes at most one stage. All stages except the last preserve their
input columns, including any extra ones, and all stages accept an empty table.

    python corpus_pipeline.py <folder with documents.parquet> <new output folder>
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm.exact_dedup import drop_exact_duplicates
from tickerloom.llm.jaccard import drop_near_duplicates
from tickerloom.llm.packing import pack_sequences
from tickerloom.llm.personal_data import mask_personal_data
from tickerloom.llm.quality import drop_low_quality
from tickerloom.llm.queries import PACKED_END_ID, SEQUENCE_LENGTH
from tickerloom.llm.tokens import get_tokenizer_path
from tickerloom.runtime import build_session, prompt_shuffle_cleanup, create_temp_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a rejected ``source``.

    Null and empty texts are dropped, and long texts are evaluated in full. Rows without a source are checked against
    the rules only. Duplicate rows are counted individually and are either all kept or all dropped.
    """
    return drop_low_quality(docs, host="source")


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows by text, ignoring whitespace. Keep the longest text, breaking ties by smallest ID.

    Null, empty and whitespace-only texts count as duplicates. Long texts are compared in full, and null IDs sort last.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (five-word shingles, Jaccard similarity >= 0.8).

    Null texts and texts without words match nothing and are kept. Long texts are compared in full. Duplicate rows
    are kept once, and a null ID is kept only if its cluster has no other ID.
    """
    return drop_near_duplicates(docs, words_per_shingle=5, threshold=0.8)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``.

    All rows are kept, including duplicates. Null and empty texts are unchanged, and long texts are scanned in full.
    """
    return mask_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per EOS-padded training sequence, with the document, start and length of each segment.

    A null or empty text yields only the EOS token, and a long text spans as many sequences as needed. Duplicate rows
    are packed individually, and null IDs are treated like any other ID.
    """
    return pack_sequences(
        docs,
        get_tokenizer_path(),
        PACKED_END_ID,
        pad_id=PACKED_END_ID,
        capacity=SEQUENCE_LENGTH,
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing results to ``output_dir`` or a shared temp directory."""
    base_dir = output_dir or create_temp_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        with prompt_shuffle_cleanup(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    print(run_pipeline(build_session(), *sys.argv[1:]).count(), "sequences packed")
