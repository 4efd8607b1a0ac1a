"""Named queries that each apply one operator to a full table in a data directory, reporting large outputs as digests."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm import (
    bpe,
    exact_dedup,
    fill_in_middle,
    filter_audit,
    jaccard,
    main_text,
    packing,
    passage_dedup,
    personal_data,
    quality,
    substring_dedup,
    token_files,
    url_filter,
)
from tickerloom.llm.fragments import TOKEN_DTYPE
from tickerloom.llm.frames import read_corpus, split_words
from tickerloom.llm.tokens import get_tokenizer_path
from tickerloom.runtime import create_temp_folder

SEQUENCE_LENGTH = 2048

# End-of-document token IDs for token files and packed sequences.
FILE_END_ID = 2
PACKED_END_ID = 1

INFILL_SEED = 7

URL_RULES = [
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
]

# Maps each audited filter's letter code to its column in ``filter_audit.flag_documents``.
AUDITED_FILTERS = {
    "A": "short",
    "B": "repetitive",
    "C": "shouting",
    "D": "symbols",
    "E": "copy",
}

_N_TOKENS_SQL = f"length(token_ids) DIV {TOKEN_DTYPE.itemsize} AS n_tokens"


def get_equivalent_sql(name: str) -> str:
    """Return the DuckDB SQL equivalent of the named query."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text()


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the row to keep from each document's group of exact duplicates, ignoring whitespace."""
    groups_df = exact_dedup.find_exact_duplicates(
        read_corpus(spark, sf_dir, "documents")
    )
    return groups_df.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def token_file_digests(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    output_dir = output or create_temp_folder(spark, "tokens")
    docs = read_corpus(spark, sf_dir, "documents")
    token_files.write_token_files(
        docs, output_dir, get_tokenizer_path(), FILE_END_ID, SEQUENCE_LENGTH
    )
    tokens_df = token_files.read_token_files(spark, output_dir)
    return tokens_df.selectExpr(
        "doc_id", "start", _N_TOKENS_SQL, "crc32(token_ids) AS ids_crc32"
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality signals, failed rules, host classification and ``kept`` flag."""
    return quality.evaluate_document_quality(
        read_corpus(spark, sf_dir, "documents")
    ).drop("row_key")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts and digest for the four base PII types, plus all spans serialized as a string."""

    def filter_spans(*pii_types: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*pii_types))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return personal_data.find_personal_data(
        read_corpus(spark, sf_dir, "documents")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(pii_type)).cast("bigint").alias(f"n_{pii_type}")
            for pii_type in personal_data.BASE_PII_TYPES
        ),
        F.sha2(serialize_spans(filter_spans(*personal_data.BASE_PII_TYPES)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of the token IDs and decoded text."""
    decoded_df = bpe.encode_and_decode(
        read_corpus(spark, sf_dir, "documents"), get_tokenizer_path()
    )
    return decoded_df.selectExpr(
        "doc_id",
        _N_TOKENS_SQL,
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def near_copy_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's four-word shingle count and near-duplicate component at a Jaccard threshold of 0.85."""
    components_df = jaccard.find_near_duplicates(
        read_corpus(spark, sf_dir, "documents"), words_per_shingle=4, threshold=0.85
    )
    return components_df.select("doc_id", "n_shingles", "component_id")


def url_verdicts(spark: SparkSession, sf_dir: str, block_list: DataFrame) -> DataFrame:
    """Classify each page as allowed or blocked by the longest matching rule, falling back to a ``url`` blocklist."""
    return url_filter.classify_urls(
        read_corpus(spark, sf_dir, "pages"), block_list, URL_RULES
    ).drop("canonical_url")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes seen in earlier documents. Return removal counts and a digest of the remaining text."""
    return passage_dedup.remove_repeated_passages(
        read_corpus(spark, sf_dir, "documents"), min_length=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts_df = main_text.extract_main_text(read_corpus(spark, sf_dir, "pages"))
    return texts_df.withColumn("n_chars", F.length("text").cast("bigint"))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each segment's position and a checksum of its token IDs."""
    docs = read_corpus(spark, sf_dir, "documents")
    return packing.pack_documents(
        docs, get_tokenizer_path(), PACKED_END_ID, SEQUENCE_LENGTH
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def infill_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply line-level fill-in-the-middle (FIM) to each document, with digests of the transformed and restored text."""
    fim_df = fill_in_middle.fill_in_middle(
        read_corpus(spark, sf_dir, "documents"), INFILL_SEED, unit="line"
    )
    return fim_df.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(
            fill_in_middle.restore_original_text(F.col("text"), F.col("form")), 256
        ).alias("restored_sha256"),
    )


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report removals per language at each step of every ordering of five filters, including good and toxic counts."""
    flagged_df = filter_audit.flag_documents(
        read_corpus(spark, sf_dir, "documents"), part="lang"
    )
    labels = {"good": F.expr("quality = 1"), "toxic": F.expr("toxic = 1")}
    labelled_df = filter_audit.with_labels(
        flagged_df, read_corpus(spark, sf_dir, "labels"), **labels
    )
    return filter_audit.audit_filters(
        labelled_df, AUDITED_FILTERS, labels=list(labels), separator=""
    ).drop("filter")


def repeated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate spans of 20+ words. Return each document's word counts and a digest of the remaining words."""
    deduped_df = substring_dedup.remove_repeated_words(
        read_corpus(spark, sf_dir, "documents"), min_words=20
    )
    remaining_text = F.array_join(split_words("text"), " ")
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )
