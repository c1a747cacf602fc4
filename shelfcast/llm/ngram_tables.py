"""Hash-partitioned n-gram tables that are built from, and queried by, blocks of tokens.

Each block deduplicates its keys and routes them to shards by a hash of the full key. This avoids
skew: the most frequent word or bigram adds no more load to a shard than any other key in the block.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.packed import CELL_DDL, Matrix, hash_rows, to_cells, unpack_cells
from shelfcast.llm.words import find_run_starts

# A shard aggregates its buffered rows whenever the buffer reaches this size.
MAX_BUFFERED_ROWS = 1 << 20
# Approximate limit on the blocks one task serves; above it, shards are replicated to more tasks.
BLOCKS_PER_LANE = 1 << 18

SHARD_DDL = "address bigint, cell binary"

ArrowRow = dict[str, pa.Scalar]


def map_rows(
    df: DataFrame, func: Callable[[ArrowRow], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each row (a block or shard), passed as a dict of values by column name."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values in zip(*batch.columns):
                yield from func(dict(zip(batch.schema.names, values))).to_batches()

    return df.mapInArrow(map_partition, schema)


class ShardRouter:
    """Routes each distinct key to its shard and maps the responses back to the original rows.

    A shard is a range of row hashes, so one sort both deduplicates keys and orders them by shard.
    """

    def __init__(self, keys: Matrix, n_shards: int = 1) -> None:
        hashes = hash_rows(keys)
        self._keys = keys
        self._shards = n_shards
        self._order = np.argsort(hashes)
        self._hashes = hashes.take(self._order)
        self._starts = find_run_starts(self._hashes)

    @property
    def counts(self) -> np.ndarray:
        """The number of occurrences of each distinct key."""
        return np.diff(self._starts, append=len(self._order))

    def distinct(self, columns: Matrix) -> list[np.ndarray]:
        """Return one value per distinct key from columns that are functionally dependent on it."""
        positions = self._order.take(self._starts)
        return [column.take(positions) for column in columns]

    def sums(self, columns: Matrix) -> list[np.ndarray]:
        return [
            np.add.reduceat(column.take(self._order), self._starts)
            for column in columns
        ]

    def send(self, values: Matrix = (), sender: int = 0) -> pa.Table:
        """Pack each distinct key, followed by its ``values``, into one cell per shard."""
        addresses = (self._hashes.take(self._starts) >> 32) * np.uint64(
            self._shards
        ) >> 32
        return to_cells(
            [*self.distinct(self._keys), *values], addresses.view(np.int64), sender
        )

    def receive(self, responses: pa.ListScalar, width: int) -> np.ndarray:
        """Expand the values returned by ``ShardedTable.look_up`` to every original key row."""
        inverse_indices = np.empty_like(self._order)
        inverse_indices[self._order] = np.repeat(
            np.arange(len(self._starts)), self.counts
        )
        return unpack_cells(responses.values, width).take(inverse_indices, axis=1)


def sum_by_key(
    routed_cells: DataFrame,
    widths: tuple[int, int, int],
    finalize: Callable[[int, np.ndarray], dict[str, pa.Array]],
    schema: str = SHARD_DDL,
) -> DataFrame:
    """Sum values by key and return one row per shard.

    ``finalize`` builds the output columns from a shard's totals, which are sorted by hash.
    ``widths`` gives the number of key columns, key-dependent columns and summed columns.
    """
    n_keys, n_fixed = widths[0], widths[0] + widths[1]

    def merge_totals(totals: list[np.ndarray], cells: list[pa.Array]) -> np.ndarray:
        rows = unpack_cells(pa.chunked_array(cells), sum(widths))
        rows = np.hstack([*totals, rows]) if totals else rows
        router = ShardRouter(rows[:n_keys])
        return np.stack(
            [*router.distinct(rows[:n_fixed]), *router.sums(rows[n_fixed:])]
        )

    def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, buffer, n_buffered = [], [], 0
        for batch in batches:
            shard = batch["address"][0].as_py()
            if n_buffered >= MAX_BUFFERED_ROWS:
                totals = [merge_totals(totals, buffer)]
                buffer = []
                n_buffered = 0
            buffer.append(batch["cell"])
            n_buffered += batch["n_rows"].to_numpy().sum()
        yield pa.record_batch(
            {"address": [shard]} | finalize(shard, merge_totals(totals, buffer))
        )

    return routed_cells.groupBy("address").applyInArrow(aggregate_shard, schema)


@dataclass(frozen=True)
class ShardedTable:
    """A table with one cell per shard, holding rows of keys followed by values, sorted by hash."""

    cells: DataFrame
    key_width: int
    n_values: int

    def look_up(
        self,
        blocks: DataFrame,
        make_router: Callable[[ArrowRow], ShardRouter],
        output_column: str,
    ) -> DataFrame:
        """Return the values for each ``block``'s keys as cells in ``output_column``; 0 if not found."""
        key_width = self.key_width
        width = self.key_width + self.n_values

        def look_up_in_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
            if not requests.num_rows:
                return requests.drop_columns("lane")
            rows = np.pad(unpack_cells(shard["cell"], width), ((0, 0), (0, 1)))
            shard_hashes = hash_rows(rows[:key_width])
            request_hashes = hash_rows(unpack_cells(requests["cell"], key_width))
            # Sort the requests so the shard is accessed sequentially rather than at random.
            order = np.argsort(request_hashes)
            positions = np.empty_like(order)
            positions[order] = np.searchsorted(
                shard_hashes[:-1], request_hashes.take(order)
            )
            values = rows[key_width:].take(positions, axis=1) * (
                shard_hashes.take(positions) == request_hashes
            )
            senders = np.repeat(
                requests["sender"].to_numpy(), requests["n_rows"].to_numpy()
            )
            return to_cells(values, senders, requests["address"][0].as_py())

        n_replicas = blocks.count() // BLOCKS_PER_LANE + 1
        requests = map_rows(
            blocks,
            lambda row: make_router(row).send((), row["block"].as_py()),
            CELL_DDL,
        )
        requests = requests.withColumn("lane", F.pmod(F.hash("sender"), n_replicas))
        replicas = self.cells.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        cogrouped = requests.groupBy("address", "lane").cogroup(
            replicas.groupBy("address", "lane")
        )
        cells_in_shard_order = F.sort_array(F.collect_list(F.struct("sender", "cell")))[
            "cell"
        ]
        return (
            cogrouped.applyInArrow(look_up_in_shard, CELL_DDL)
            .groupBy(F.col("address").alias("block"))
            .agg(cells_in_shard_order.alias(output_column))
        )
