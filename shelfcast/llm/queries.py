"""Queries that run each operator on a full input table and report one row per document.

Long outputs, such as cleaned texts and token ids, are reported as SHA-256 digests so that two runs
can be compared cheaply.
"""

import hashlib
import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.bpe import BytePairCodec
from shelfcast.llm.katz import KatzModel
from shelfcast.llm.license_templates import BASE_PHRASES, NOTICE_TEMPLATES
from shelfcast.llm.licenses import scan_licenses
from shelfcast.llm.lines import deduplicate_lines
from shelfcast.llm.mixing import compute_damped_weights, mix_sources
from shelfcast.llm.near_duplicates import near_duplicate_groups
from shelfcast.llm.quality import evaluate_quality
from shelfcast.llm.substrings import remove_repeated_passages
from shelfcast.llm.warc import read_warc, write_warc
from shelfcast.llm.warc_records import ORIGINAL_PAGE_ID, PAGE_ID
from shelfcast.sources.scratch import make_scratch_path


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/documents.parquet")


def archived_pages(
    spark: SparkSession, input_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back and return each record's metadata."""
    archive_dir = archive_dir or make_scratch_path(spark, "archives")
    write_warc(spark.read.parquet(f"{input_dir}/pages.parquet"), archive_dir)

    def get_field(name: str) -> Column:
        return F.try_element_at("fields", F.lit(name.lower()))

    is_revisit = get_field("WARC-Type") == "revisit"
    declared_bytes = F.regexp_extract("http_header", r"Content-Length: (\d+)", 1).cast(
        "bigint"
    )
    declared_digest = F.substring_index(get_field("WARC-Payload-Digest"), ":", -1)
    computed_digest = _hex_to_base32(F.sha1("payload"))
    return read_warc(spark, archive_dir).select(
        get_field(PAGE_ID).cast("bigint").alias("page_id"),
        F.when(is_revisit, declared_bytes)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(computed_digest)
        .alias("payload_digest"),
        get_field("WARC-Type").alias("record_type"),
        get_field(ORIGINAL_PAGE_ID).cast("bigint").alias("refers_to"),
        get_field("WARC-Target-URI").alias("url"),
    )


def _hex_to_base32(hex_digits: Column) -> Column:
    """Convert hex to RFC 4648 base32, mapping every ten hex digits to eight base32 digits."""
    groups = F.regexp_extract_all(hex_digits, F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(groups, lambda group: F.lpad(F.conv(group, 16, 32), 8, "0")), ""
    )
    base32hex_alphabet = (string.digits + string.ascii_uppercase)[:32]
    return F.translate(digits, base32hex_alphabet, string.ascii_uppercase + "234567")


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the words removed from each document as duplicates of passages in earlier documents."""
    deduplicated = remove_repeated_passages(read_documents(spark, input_dir))
    normalized_text = F.trim(F.regexp_replace("text", r"\s(?:\s+|(?<! ))", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def shared_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the lines dropped from each document because three or more documents share them."""
    return deduplicate_lines(read_documents(spark, input_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the document read schedule for a mix weighted so that no source dominates."""
    docs = read_documents(spark, input_dir).select("doc_id", "source", "n_chars")
    return mix_sources(docs, compute_damped_weights(docs))


def token_round_trip(
    spark: SparkSession, input_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""

    @F.arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def compute_digests(round_trips: pa.Array) -> pa.Array:
        token_ids, decoded_texts = round_trips.flatten()
        columns = [
            token_ids.value_lengths().cast(pa.int64()),
            [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in token_ids
            ],
            [hashlib.sha256(text.as_buffer()).hexdigest() for text in decoded_texts],
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_tokens", "ids_sha256", "decoded_sha256"]
        )

    digests = compute_digests(BytePairCodec(spark, tokenizer).round_trip("text")).alias(
        "trip"
    )
    return (
        read_documents(spark, input_dir)
        .select("doc_id", digests)
        .select("doc_id", "trip.*")
    )


def license_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the positions of base phrase matches."""
    scanned = scan_licenses(
        read_documents(spark, input_dir), BASE_PHRASES + NOTICE_TEMPLATES
    )
    base_notices = F.filter(
        "notices", lambda notice: notice.template < len(BASE_PHRASES)
    )

    def format_labels(notices_column: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(F.col(notices_column).label)), ","
        )

    return scanned.select(
        "doc_id", "n_words", "notices", base_notices.alias("base")
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("notices").alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return near_duplicate_groups(read_documents(spark, input_dir))


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score all documents with a model trained on a 90% split. Rows with a null id are held out."""
    docs = read_documents(spark, input_dir)
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(True)
    )
    model, scores = KatzModel.fit_and_score(docs, trains=~held_out)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.summary.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    return evaluate_quality(
        read_documents(spark, input_dir).select("doc_id", "text")
    ).drop("text")
