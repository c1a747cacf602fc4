"""Line-level deduplication across documents, using only DataFrame operations.

Documents are added to a ``LineIndex`` in batches of descending ids. A line is indexed by the first
batch that contains it, so the largest id owns it and occurrences in other documents are duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.columns import (
    WHITESPACE,
    PassthroughColumns,
    ascii_lower,
    bind,
    coalesce_empty,
    short_text_hash,
)
from shelfcast.llm.groups import salted_join, aggregate_by_key
from shelfcast.llm.line_index import LineIndex
from shelfcast.llm.runtime import checkpoint_to_parquet
from shelfcast.sources.scratch import make_scratch_path


def deduplicate_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_documents: int = 3,
    batches: int = 4,
    index: LineIndex | None = None,
) -> DataFrame:
    """Remove duplicate lines from ``text``, and add ``n_lines`` (before removal) and ``n_dropped``.

    Lines are compared after trimming whitespace and ASCII lowercasing. A normalized line with at
    least ``min_chars`` code points that occurs in at least ``min_documents`` documents is kept only
    in its owner, which retains every occurrence. A null or empty text is one empty line. Rows with
    the same id count as one document. Rows with a null id are neither counted nor deduplicated.

    The number of ``batches`` does not affect the result. Pass a persistent ``index`` to also
    deduplicate against earlier loads; those keep their lines and together count as one document.
    """
    if min_documents < 2 or batches < 1:
        raise ValueError("min_documents must be at least 2, and batches at least 1")
    spark = docs.sparkSession
    index = index or LineIndex(spark, make_scratch_path(spark, "line-index"))
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    hashed_docs = passthrough.rows.withColumn("tag", short_text_hash("text"))

    lines = checkpoint_to_parquet(_hash_lines(hashed_docs, min_chars), "lines")
    for batch_filter in _build_batch_filters(lines, batches):
        index.add(lines.where(batch_filter))

    duplicates = checkpoint_to_parquet(
        lines.join(index.owners(), ["line_hash", "doc_id"], "left_anti"), "repeats"
    )
    line_doc_pairs = duplicates.select("line_hash", "doc_id").distinct()
    frequent_lines = aggregate_by_key(
        line_doc_pairs, "line_hash", min_rows=min_documents - 1
    )
    drop_positions = (
        salted_join(duplicates, frequent_lines, "line_hash", "doc_id")
        .groupBy("doc_id", "tag")
        .agg(F.sort_array(F.collect_set("line_no")).alias("dropped"))
    )
    annotated_docs = hashed_docs.join(
        drop_positions, ["doc_id", "tag"], "left"
    ).withColumns(
        {
            "lines": _split_lines(),
            "dropped": F.coalesce("dropped", F.array().cast("array<int>")),
        }
    )
    return passthrough.restore(
        annotated_docs,
        text=F.array_join(_remove_lines_at(F.col("lines"), F.col("dropped")), "\n"),
        n_lines=F.size("lines").cast("bigint"),
        n_dropped=F.size("dropped").cast("bigint"),
    )


def _split_lines() -> Column:
    return F.split(coalesce_empty("text"), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return the position and hash of each line with at least ``min_chars`` code points.

    The hash is the SHA-256 of the normalized line, truncated to 128 bits.
    """
    line_hash = F.unhex(F.substring(F.sha2(ascii_lower(F.col("line")), 256), 1, 32))
    trimmed = F.transform(_split_lines(), lambda line: F.btrim(line, F.lit(WHITESPACE)))
    return (
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", "tag", F.posexplode(trimmed).alias("line_no", "line"))
        .where(F.length("line") >= min_chars)
        .select("doc_id", "tag", "line_no", line_hash.alias("line_hash"))
    )


def _build_batch_filters(lines: DataFrame, batches: int) -> list[Column]:
    """Build range filters that split the lines into roughly equal batches, largest ids first."""
    fractions = [i / batches for i in range(batches)]
    quantiles = lines.agg(F.percentile_approx("doc_id", fractions)).first()[0] or []
    filters, remaining = [], F.lit(True)
    for bound in sorted(set(quantiles[1:]), reverse=True):
        filters.append(remaining & (F.col("doc_id") > bound))
        remaining = F.col("doc_id") <= bound
    return [*filters, remaining]


def _remove_lines_at(lines: Column, positions: Column) -> Column:
    """Remove the elements of ``lines`` at ``positions``, which must be in ascending order."""
    lower_bounds = F.concat(F.array(F.lit(-1)), positions)
    upper_bounds = F.concat(positions, F.array(F.size(lines)))

    def slice_between_bounds(line_array: Column) -> Column:
        return F.zip_with(
            lower_bounds,
            upper_bounds,
            lambda lo, hi: F.slice(line_array, lo + 2, hi - lo - 1),
        )

    return F.flatten(bind(lines, slice_between_bounds))
