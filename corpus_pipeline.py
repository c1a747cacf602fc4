"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes the session, the previous stage's output, and the input directory. All but the last
preserve the input columns, regardless of their names.

Texts are never truncated, and empty input produces empty output. Null text is treated as an empty
string, and a null source is grouped with the small sources. A row with a null id is never a
duplicate of a row with a non-null id. Identical rows are kept or dropped together until
near-deduplication reduces them to one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.bpe import BytePairCodec
from shelfcast.llm.columns import PassthroughColumns, coalesce_empty
from shelfcast.llm.lines import deduplicate_lines
from shelfcast.llm.mixing import compute_damped_weights, mix_sources
from shelfcast.llm.near_duplicates import drop_near_duplicates
from shelfcast.llm.quality import evaluate_quality
from shelfcast.llm.queries import read_documents
from shelfcast.llm.runtime import checkpoint_to_parquet


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    passthrough = PassthroughColumns(docs, "text")
    return passthrough.restore(evaluate_quality(passthrough.rows).where("kept"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicated lines, recompute ``n_chars``, and drop documents that become blank."""
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    cleaned_df = deduplicate_lines(passthrough.rows)
    has_content = (F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")
    return passthrough.restore(
        cleaned_df.where(has_content), n_chars=F.length("text").cast("bigint")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster and deduplicate identical rows."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented sources and sort the documents into training order."""
    passthrough = PassthroughColumns(docs, "doc_id", "source")
    return passthrough.restore(
        mix_sources(passthrough.rows, compute_damped_weights(docs)).orderBy("position")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``; ``lossless`` flags whether decoding restores it."""
    passthrough = PassthroughColumns(docs, "text")
    return passthrough.restore(
        passthrough.rows.withColumn("trip", BytePairCodec(spark).round_trip("text")),
        n_tokens=F.size("trip.token_ids").cast("bigint"),
        token_ids=F.col("trip.token_ids"),
        lossless=F.col("trip.decoded") == coalesce_empty("text"),
    ).drop("text")


STAGES = [
    ("quality_rules", keep_quality),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", keep_one_per_group),
    ("source_mix", mix),
    ("bpe_tokens", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
