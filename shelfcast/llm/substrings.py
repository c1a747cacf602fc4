"""Exact substring deduplication across documents, using difference cover sampling.

A difference cover is a set of residues whose pairwise differences yield every residue modulo a
period. For any offset between two copies of a passage, both reach a covered position together
within one period (Burkhardt and Kärkkäinen, 2003). Short anchors are therefore hashed only at
covered positions (about a fifth of all positions), yet every duplicate window still contains an
anchor that both copies share.

Each shared anchor is then expanded to the full windows that contain it, and identical windows are
grouped by their 128-bit hash. This is exact for any number of copies and needs no pairwise
document comparison.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.columns import PassthroughColumns, short_text_hash
from shelfcast.llm.runtime import configure_workers, checkpoint_to_parquet
from shelfcast.llm.words import (
    TokenizedTexts,
    from_flat_bytes,
    interval_mask,
    lengths_to_offsets,
    find_run_starts,
    segment_sums,
    split_batches,
    slice_by_bytes,
)

# Occurrences to buffer for the map-side combine. Each hash is then shuffled for only one document
# per buffer, which limits skew: even the most frequent passage yields one row per this many.
COMBINE_BUFFER_ROWS = 1 << 19

# Whether a document is the only, first or a later one with a given hash in a combine buffer.
_ALONE, _FIRST, _LATER = 0, 1, 2
_OCCURRENCES_DDL = (
    "high bigint, low bigint, doc_id bigint, tag int, standing tinyint, at array<int>"
)
_REMOVAL_RESULT_DDL = (
    "text string, n_words bigint, n_removed bigint,"
    " removed_spans array<struct<start bigint, end bigint>>"
)


@dataclass(frozen=True)
class DifferenceCover:
    """A difference cover. Defaults to Singer's perfect difference set, minimal for its period."""

    period: int = 31
    residues: tuple[int, ...] = (0, 1, 3, 8, 12, 18)

    def __post_init__(self) -> None:
        if (
            len({(a - b) % self.period for a in self.residues for b in self.residues})
            < self.period
        ):
            raise ValueError(
                f"{self.residues} is no difference cover modulo {self.period}"
            )

    def holds(self, positions: np.ndarray) -> np.ndarray:
        is_covered = np.isin(np.arange(self.period), np.mod(self.residues, self.period))
        return is_covered[positions % self.period]


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, cover: DifferenceCover = DifferenceCover()
) -> DataFrame:
    """Remove from ``text`` every ``window``-word sequence that also occurs in a lower ``doc_id``.

    Sequences are compared word for word against the original input. Each removed word is dropped
    with its trailing whitespace, and the remaining text is unchanged. Adds ``n_words``,
    ``n_removed`` and ``removed_spans`` (half-open word ranges). Null text becomes an empty string.
    Duplicates within one text or one id are kept, and rows with a null id are excluded from
    matching.
    """
    if window < cover.period:
        raise ValueError("the window must be at least as long as the cover's period")
    configure_workers(docs.sparkSession)
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    tagged = passthrough.rows.withColumn("tag", short_text_hash("text"))
    texts = tagged.select(F.col("doc_id").cast("bigint"), "tag", "text").dropna()
    by_hash = Window.partitionBy("high", "low")
    min_doc_id = F.min("doc_id").over(by_hash)
    max_doc_id = F.max("doc_id").over(by_hash)

    anchors = _find_occurrences(
        texts, partial(_hash_anchors, window=window, cover=cover)
    )
    shared_anchors = _group_positions_by_text(
        anchors, (F.col("standing") != _ALONE) | (min_doc_id < max_doc_id), "anchors"
    )

    candidates = texts.join(shared_anchors, ["doc_id", "tag"])
    windows = _find_occurrences(
        candidates, partial(_hash_candidate_windows, window=window, cover=cover)
    )
    is_duplicate = (F.col("standing") == _LATER) | (min_doc_id < F.col("doc_id"))
    duplicates = _group_positions_by_text(windows, is_duplicate, "repeated-windows")

    @F.arrow_udf(_REMOVAL_RESULT_DDL)
    def remove_windows_udf(texts: pa.Array, positions: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_windows(texts[chunk], positions[chunk], window)
                for chunk in slice_by_bytes(texts)
            ]
        )

    deduplicated = tagged.join(duplicates, ["doc_id", "tag"], "left").withColumn(
        "cut", remove_windows_udf("text", "at")
    )
    fields = deduplicated.schema["cut"].dataType.names
    return passthrough.restore(
        deduplicated, **{name: F.col("cut")[name] for name in fields}
    )


def _hash_anchors(
    batch: pa.RecordBatch, window: int, cover: DifferenceCover
) -> list[np.ndarray]:
    """Hash the anchors at covered positions. 64 bits suffice, as collisions only add candidates."""
    words = TokenizedTexts(batch["text"])
    width = window - cover.period + 1
    long_enough = np.repeat(words.counts >= window, words.counts)
    starts = np.flatnonzero(
        cover.holds(words.positions) & words.starts_window(width) & long_enough
    )
    hashes = words.run_hashes(starts, width)
    return [
        hashes,
        np.zeros_like(hashes),
        *_get_occurrence_locations(batch, words, starts),
    ]


def _hash_candidate_windows(
    batch: pa.RecordBatch, window: int, cover: DifferenceCover
) -> list[np.ndarray]:
    """Hash every window that contains one of the shared anchors in the ``at`` column."""
    words = TokenizedTexts(batch["text"])
    anchors = _to_global_word_indices(words, batch["at"])
    min_starts = anchors - np.minimum(words.positions[anchors], cover.period - 1)
    starts = np.flatnonzero(
        interval_mask(min_starts, anchors + 1, len(words)) & words.starts_window(window)
    )
    hashes = (words.run_hashes(starts, window, lane) for lane in (0, 1))
    return [*hashes, *_get_occurrence_locations(batch, words, starts)]


def _get_occurrence_locations(
    batch: pa.RecordBatch, words: TokenizedTexts, starts: np.ndarray
) -> list[np.ndarray]:
    text_indices = words.owners[starts]
    key_columns = (batch[name].to_numpy()[text_indices] for name in ("doc_id", "tag"))
    return [*key_columns, words.positions[starts].astype(np.int32)]


def _to_global_word_indices(
    words: TokenizedTexts, positions: pa.ListArray
) -> np.ndarray:
    """Convert per-text word positions to indices into the flattened word sequence."""
    lengths = positions.value_lengths().fill_null(0).to_numpy()
    return np.repeat(words.bounds[:-1], lengths) + positions.flatten().to_numpy()


def _find_occurrences(texts: DataFrame, hash_fn: partial) -> DataFrame:
    """Return the hashes and locations produced by ``hash_fn``, combined within each partition."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_rows = [], 0
        for columns in map(hash_fn, split_batches(batches)):
            buffer.append(columns)
            n_rows += len(columns[0])
            if n_rows >= COMBINE_BUFFER_ROWS:
                yield from _combine_occurrences(*map(np.concatenate, zip(*buffer)))
                buffer, n_rows = [], 0
        if n_rows:
            yield from _combine_occurrences(*map(np.concatenate, zip(*buffer)))

    return texts.mapInArrow(process_partition, _OCCURRENCES_DDL)


def _combine_occurrences(
    high: np.ndarray,
    low: np.ndarray,
    doc_id: np.ndarray,
    tag: np.ndarray,
    positions: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per hash for its first document, and one per document for its later occurrences.

    Later occurrences are known duplicates regardless of other partitions, so they are keyed by
    ``doc_id`` instead of by hash.
    """
    order = np.lexsort((tag, doc_id, low, high))
    high, low, doc_id, tag, positions = (
        column[order] for column in (high, low, doc_id, tag, positions)
    )
    starts = find_run_starts(high, low)
    sizes = np.diff(starts, append=len(order))
    is_later = doc_id > np.repeat(doc_id[starts], sizes)
    has_later = doc_id < np.repeat(doc_id[starts + sizes - 1], sizes)
    status = np.select([is_later, has_later], [_LATER, _FIRST], _ALONE).astype(np.int8)
    high[is_later], low[is_later] = doc_id[is_later], 0

    duplicates = np.flatnonzero(is_later)
    for rows in (
        np.flatnonzero(~is_later),
        duplicates[np.lexsort((tag[duplicates], doc_id[duplicates]))],
    ):
        key = [
            high[rows].view(np.int64),
            low[rows].view(np.int64),
            doc_id[rows],
            tag[rows],
        ]
        group_starts = find_run_starts(*key)
        position_lists = pa.ListArray.from_arrays(
            np.append(group_starts, len(rows)), positions[rows]
        )
        columns = [
            *(column[group_starts] for column in key),
            status[rows[group_starts]],
            position_lists,
        ]
        yield pa.record_batch(
            columns, ["high", "low", "doc_id", "tag", "standing", "at"]
        )


def _group_positions_by_text(
    occurrences: DataFrame, condition: Column, purpose: str
) -> DataFrame:
    """Collect, per text, the sorted positions of the occurrences that match ``condition``."""
    filtered = occurrences.withColumn("wanted", condition).where("wanted")
    positions = F.sort_array(F.flatten(F.collect_list("at")))
    return checkpoint_to_parquet(
        filtered.groupBy("doc_id", "tag").agg(positions.alias("at")), purpose
    )


def _remove_windows(
    texts: pa.Array, positions: pa.ListArray, window: int
) -> pa.StructArray:
    words = TokenizedTexts(texts)
    window_starts = _to_global_word_indices(words, positions)
    removed_mask = interval_mask(window_starts, window_starts + window, len(words))
    run_starts = find_run_starts(removed_mask, words.owners)
    is_removed_run = removed_mask[run_starts]
    span_starts = run_starts[is_removed_run]
    span_ends = np.append(run_starts, len(words))[1:][is_removed_run]
    text_indices = words.owners[span_starts]

    next_word_offsets = np.append(words.starts, len(words.data))[span_ends]
    byte_ends = np.minimum(next_word_offsets, words.offsets[text_indices + 1])
    boundaries = np.column_stack([words.starts[span_starts], byte_ends]).ravel()
    lengths = np.diff(boundaries, prepend=0, append=len(words.data))
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    cleaned_texts = from_flat_bytes(
        words.data[keep_mask],
        lengths_to_offsets(segment_sums(keep_mask, words.offsets)),
    )

    text_starts = words.bounds[text_indices]
    spans = pa.ListArray.from_arrays(
        np.searchsorted(span_starts, words.bounds),
        pa.StructArray.from_arrays(
            [span_starts - text_starts, span_ends - text_starts], ["start", "end"]
        ),
    )
    return pa.StructArray.from_arrays(
        [
            cleaned_texts.view(pa.string()),
            words.counts,
            segment_sums(removed_mask, words.bounds),
            spans,
        ],
        ["text", "n_words", "n_removed", "removed_spans"],
    )
