"""Encode documents as blocks of token ids: ASCII-lowercased words followed by an end token."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.ngram_tables import ShardRouter, ArrowRow, ShardedTable, map_rows
from shelfcast.llm.packed import Matrix, pack_cells, unpack_cells
from shelfcast.llm.runtime import configure_workers
from shelfcast.llm.words import TokenizedTexts, lengths_to_offsets, split_batches

BLOCK_BYTES = 6 << 20
# Ids of the start-of-text padding and the first vocabulary word. Id 0 is for unknown words.
START, FIRST_ID = 1, 2

_END_TOKEN_HASH = 0
_BLOCK_DDL = (
    "trains boolean, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>,"
    " words binary, tokens binary"
)


def build_hashed_blocks(docs: DataFrame, is_training: Column) -> DataFrame:
    """Pack whole documents into blocks, one per row, of about ``BLOCK_BYTES`` of text each.

    ``words`` holds the 63-bit hash and count of each distinct token in the block, most frequent
    first, and ``tokens`` holds indices into ``words`` in document order. All documents in a block
    have the same ``trains`` value. Checkpoint the result to make the block ids stable.
    """
    configure_workers(docs.sparkSession)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffers = defaultdict(list)
        for batch in split_batches(batches):
            train_flags = batch["trains"].to_numpy(zero_copy_only=False)
            for flag in np.unique(train_flags):
                buffers[flag].append(batch.filter(train_flags == flag))
                if sum(chunk.nbytes for chunk in buffers[flag]) >= BLOCK_BYTES:
                    yield _build_block(pa.concat_batches(buffers.pop(flag)))
        yield from (
            _build_block(pa.concat_batches(chunks)) for chunks in buffers.values()
        )

    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        "text",
        is_training.eqNullSafe(True).alias("trains"),
    )
    return texts.mapInArrow(process_partition, _BLOCK_DDL).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _build_block(docs: pa.RecordBatch) -> pa.RecordBatch:
    words = TokenizedTexts(docs["text"], lower=True)
    list_offsets = [0, docs.num_rows]
    indices, digests = words.dictionary
    hashes = np.append((digests[:, 0] >> 1).view(np.int64), _END_TOKEN_HASH)
    tokens = np.insert(indices, words.bounds[1:], len(digests))
    counts = np.bincount(tokens)
    by_count = np.argsort(-counts)
    ranks = np.empty_like(tokens, shape=len(counts))
    ranks[by_count] = np.arange(len(counts))
    return pa.record_batch(
        {
            "trains": docs["trains"][:1],
            "n_tokens": [len(tokens)],
            "doc_ids": pa.ListArray.from_arrays(list_offsets, docs["doc_id"]),
            "lengths": pa.ListArray.from_arrays(list_offsets, words.counts + 1),
            "words": pack_cells([hashes[by_count], counts[by_count]]),
            "tokens": pack_cells([ranks.take(tokens)]),
        }
    )


def assign_vocabulary_ids(
    blocks: DataFrame, vocabulary: ShardedTable, n_shards: int
) -> DataFrame:
    """Replace the hashed ``words`` of each block with their vocabulary ids and counts."""

    def build_router(block: ArrowRow) -> ShardRouter:
        return ShardRouter(unpack_cells(block["words"], 2)[:1], n_shards)

    def assign_ids(block: ArrowRow) -> pa.Table:
        entries = build_router(block).receive(block.pop("entries"), 2)
        passthrough = {name: pa.repeat(value, 1) for name, value in block.items()}
        return pa.table(passthrough | {"words": pack_cells(entries)})

    entries = vocabulary.look_up(
        blocks.select("block", "words"), build_router, "entries"
    )
    return map_rows(
        blocks.join(entries, "block"), assign_ids, f"block bigint, {_BLOCK_DDL}"
    )


class TokenBlock:
    """A lazily unpacked block with vocabulary ids. Its last word is the padding token."""

    def __init__(self, block: ArrowRow) -> None:
        self.block = block
        self.offsets = lengths_to_offsets(block["lengths"].values.to_numpy())
        self.word_ids, self.word_counts = np.hstack(
            [unpack_cells(block["words"], 2), [[START], [0]]]
        )

    @cached_property
    def numbers(self) -> np.ndarray:
        """The index of each token in the block's word list."""
        return unpack_cells(self.block["tokens"], 1)[0]

    def earlier(self, lag: int) -> np.ndarray:
        """Return ``numbers`` lagged by ``lag`` tokens, padded at the start of each document."""
        indices = self.numbers
        for _ in range(lag):
            indices = np.roll(indices, 1)
            indices[self.offsets[:-1]] = len(self.word_ids) - 1
        return indices

    def ngrams(self, order: int) -> Matrix:
        """Return the word ids of the n-gram ending at each token."""
        return [self.word_ids.take(self.earlier(lag)) for lag in reversed(range(order))]

    def contexts(self, order: int) -> Matrix:
        """Return the context of each n-gram. For bigrams, each of the block's words appears once."""
        return [self.word_ids] if order == 2 else self.ngrams(order)[:-1]

    def by_context(self, order: int, values: np.ndarray) -> np.ndarray:
        """Expand values aligned with ``contexts`` to one value per token."""
        return values.take(self.earlier(1), axis=1) if order == 2 else values
