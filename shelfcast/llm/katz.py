"""A Katz backoff language model (Katz, 1987) over all n-grams of a corpus, without count cutoffs.

Good-Turing discounting reduces the counts of rare n-grams. Each context redistributes its
discounted mass to the words never seen after it, in proportion to their lower-order probability;
its backoff weight normalizes the total to exactly 1. The mass discounted from unigrams is the
out-of-vocabulary probability.

The model is stored as a folder of hash-partitioned tables. It is never collected or broadcast.
"""

import json
import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.ngram_tables import (
    SHARD_DDL,
    ShardRouter,
    ArrowRow,
    ShardedTable,
    map_rows,
    sum_by_key,
)
from shelfcast.llm.packed import CELL_DDL, pack_cells, unpack_cells
from shelfcast.llm.runtime import checkpoint_to_parquet, materialize_at, stored_briefly
from shelfcast.llm.token_blocks import (
    FIRST_ID,
    TokenBlock,
    build_hashed_blocks,
    assign_vocabulary_ids,
)
from shelfcast.llm.words import segment_sums
from shelfcast.sources.folders import published, read_bytes, write_bytes
from shelfcast.sources.scratch import make_scratch_path

SHARD_TOKENS = 1 << 20
BASE_SMOOTHING = 0.1
# Discounts are stored as fixed-point integers at this scale, so their sums are exact.
_FIXED_POINT_SCALE = 1 << 24
_SHARD_FREQUENCIES_DDL = f"{SHARD_DDL}, frequencies array<bigint>"
_SCORES_DDL = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)

ArrayOrFloat = np.ndarray | float


def good_turing_discounts(frequencies: Mapping[int, int], max_count: int) -> list[int]:
    """Return the fixed-point discount for each n-gram count from 0 to ``max_count + 1``.

    ``frequencies`` maps each count to the number of n-grams with that count. Counts above
    ``max_count`` are not discounted, nor are counts whose data is too sparse to give an estimate
    strictly between 0 and the count itself.
    """
    n = [frequencies.get(count, 0) for count in range(max_count + 2)]
    discounts = [0] * len(n)
    correction = (max_count + 1) * n[-1] / n[1] if n[1] else 1
    for count in range(1, max_count + 1):
        if n[count] and correction < 1:
            ratio = ((count + 1) * n[count + 1] / (count * n[count]) - correction) / (
                1 - correction
            )
            discount = round(count * (1 - ratio) * _FIXED_POINT_SCALE)
            discounts[count] = (
                discount if 0 < discount < count * _FIXED_POINT_SCALE else 0
            )
    return discounts


@dataclass(frozen=True)
class ModelSummary:
    """Global model parameters needed by every task, with the calculations that use them."""

    n_tokens: int
    shards: int
    n_types: int
    unknown_loss: int
    discounts: list[list[int]]

    def losses(self, order: int, counts: np.ndarray) -> np.ndarray:
        return np.take(self.discounts[order - 1], counts, mode="clip")

    def ngram_route(self, order: int, tokens: TokenBlock) -> ShardRouter:
        return ShardRouter(tokens.ngrams(order), self.shards)

    def context_route(self, order: int, tokens: TokenBlock) -> ShardRouter:
        return ShardRouter(tokens.contexts(order), self.shards)

    @property
    def word_denominator(self) -> int:
        return _context_denominator(self.n_tokens, self.unknown_loss)

    def statistics(
        self, order: int, tokens: TokenBlock
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's n-gram count, context denominator and backoff weight."""
        (counts,) = self.ngram_route(order, tokens).receive(
            tokens.block[f"ngrams_{order}"], 1
        )
        context_stats = self.context_route(order, tokens).receive(
            tokens.block[f"contexts_{order}"], 2
        )
        denominators, weights = tokens.by_context(order, context_stats)
        weights = np.where(denominators, weights.view(np.float64), 1)
        return counts, np.maximum(denominators, 1), weights

    def probabilities(self, order: int, tokens: TokenBlock) -> np.ndarray:
        """Return each token's probability given the preceding ``order - 1`` tokens."""

        def discount_or_back_off(
            counts: np.ndarray, denominators: ArrayOrFloat, unseen_prob: ArrayOrFloat
        ) -> np.ndarray:
            discounted_counts = counts - self.losses(order, counts) / _FIXED_POINT_SCALE
            return np.where(counts, discounted_counts / denominators, unseen_prob)

        if order == 1:
            oov_prob = _leftover_probability(
                self.word_denominator, self.n_tokens, self.unknown_loss
            )
            unigram_probs = discount_or_back_off(
                tokens.word_counts, self.word_denominator, oov_prob
            )
            return unigram_probs.take(tokens.numbers)
        counts, denominators, weights = self.statistics(order, tokens)
        return discount_or_back_off(
            counts, denominators, weights * self.probabilities(order - 1, tokens)
        )


def _context_denominator(total: ArrayOrFloat, discount: ArrayOrFloat) -> ArrayOrFloat:
    """Return the total count, plus one if nothing was discounted, to avoid zero probabilities."""
    return total + (discount == 0)


def _leftover_probability(
    denominator: ArrayOrFloat, total: ArrayOrFloat, discount: ArrayOrFloat
) -> ArrayOrFloat:
    """Return the probability mass not assigned to n-grams with this total count and discount."""
    return (denominator - total + discount / _FIXED_POINT_SCALE) / denominator


@dataclass(frozen=True)
class KatzModel:
    """A persisted model: the vocabulary, plus n-gram and context tables for orders 2 and up."""

    spark: SparkSession
    folder: str
    summary: ModelSummary

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 2,
        max_discounted: int = 5,
        folder: str | None = None,
    ) -> "KatzModel":
        """Fit a model on all documents.

        A null or empty text contributes only an end-of-text token. Duplicate rows are counted each
        time. If ``docs`` is empty, every token is out of vocabulary and has probability 1.
        """
        return cls._fit(docs, F.lit(True), order, max_discounted, folder)[0]

    @classmethod
    def fit_and_score(
        cls,
        docs: DataFrame,
        trains: Column,
        order: int = 2,
        max_discounted: int = 5,
        folder: str | None = None,
    ) -> tuple["KatzModel", DataFrame]:
        """Fit on the rows where ``trains`` is true and score all rows, reading ``docs`` once."""
        model, blocks = cls._fit(docs, trains, order, max_discounted, folder)
        return model, model._score(blocks)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        return cls(
            spark,
            folder,
            ModelSummary(**json.loads(read_bytes(spark, f"{folder}/summary.json"))),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and the log10 probability ``score`` per row.

        ``base_score`` is the log10 probability under a unigram model with additive smoothing of
        ``BASE_SMOOTHING``. A null or empty text has only an end-of-text token. Document ids are
        passed through unchanged.
        """
        with stored_briefly(
            build_hashed_blocks(docs, F.lit(False)), "hashed-blocks"
        ) as hashed_blocks:
            blocks = self._numbered(hashed_blocks)
        return self._score(blocks)

    def _score(self, blocks: DataFrame) -> DataFrame:
        blocks_with_stats = self._with_statistics(
            blocks, 2, len(self.summary.discounts)
        )
        return map_rows(
            blocks_with_stats, partial(_score_block, self.summary), _SCORES_DDL
        )

    @classmethod
    def _fit(
        cls,
        docs: DataFrame,
        trains: Column,
        order: int,
        max_discounted: int,
        folder: str | None,
    ) -> tuple["KatzModel", DataFrame]:
        if order < 1:
            raise ValueError("the order must be at least 1")
        spark = docs.sparkSession
        folder = folder or make_scratch_path(spark, "language-model")
        with published(spark, folder) as staging_path:
            with stored_briefly(
                build_hashed_blocks(docs, trains), "hashed-blocks"
            ) as hashed_blocks:
                model = cls._fit_words(
                    hashed_blocks.where("trains"), staging_path, max_discounted
                )
                blocks = model._numbered(hashed_blocks)
            for next_order in range(2, order + 1):
                model = model._fit_order(
                    blocks.where("trains"), next_order, max_discounted
                )
            write_bytes(
                spark,
                f"{staging_path}/summary.json",
                json.dumps(asdict(model.summary)).encode(),
            )
        return cls.load(spark, folder), blocks

    @classmethod
    def _fit_words(
        cls, hashed_blocks: DataFrame, folder: str, max_discounted: int
    ) -> "KatzModel":
        n_tokens = hashed_blocks.agg(F.sum("n_tokens")).first()[0] or 0
        n_shards = max(1, math.ceil(n_tokens / SHARD_TOKENS))

        def route_word_counts(block: ArrowRow) -> pa.Table:
            words = unpack_cells(block["words"], 2)
            router = ShardRouter(words[:1], n_shards)
            return router.send(router.sums(words[1:]))

        def assign_word_ids(shard: int, rows: np.ndarray) -> dict[str, pa.Array]:
            """Assign ids by descending count, so frequent words pack into fewer bytes."""
            hashes, counts = rows
            ids = (
                FIRST_ID
                + np.argsort(np.argsort(-counts, kind="stable")) * n_shards
                + shard
            )
            return {
                "cell": pack_cells([hashes, ids, counts]),
                "frequencies": _count_histogram(counts, max_discounted),
            }

        routed = map_rows(hashed_blocks.select("words"), route_word_counts, CELL_DDL)
        words = materialize_at(
            sum_by_key(routed, (1, 0, 1), assign_word_ids, _SHARD_FREQUENCIES_DDL),
            f"{folder}/words",
        )
        frequencies = _collect_count_frequencies(words)
        discounts = good_turing_discounts(frequencies, max_discounted)
        total_discount = sum(
            discount * frequencies.get(count, 0)
            for count, discount in enumerate(discounts)
        )
        summary = ModelSummary(
            n_tokens, n_shards, sum(frequencies.values()), total_discount, [discounts]
        )
        return cls(hashed_blocks.sparkSession, folder, summary)

    def _fit_order(
        self, blocks: DataFrame, order: int, max_discounted: int
    ) -> "KatzModel":
        """Count the n-grams of the next order and compute the backoff weights of their contexts."""

        def pack_ngram_shard(shard: int, rows: np.ndarray) -> dict[str, pa.Array]:
            return {
                "cell": pack_cells([*rows[:order], rows[-1]]),
                "frequencies": _count_histogram(rows[-1], max_discounted),
                "lower": pack_cells(rows[order:-1]),
            }

        blocks_with_stats = self._with_statistics(blocks, max(order - 1, 2), order - 1)
        routed = map_rows(
            blocks_with_stats, partial(_route_ngrams, self.summary, order), CELL_DDL
        )
        widths = order, _n_lower_values(order), 1
        ngram_counts = sum_by_key(
            routed, widths, pack_ngram_shard, f"{_SHARD_FREQUENCIES_DDL}, lower binary"
        )
        with stored_briefly(ngram_counts, "ngrams") as ngrams:
            discounts = good_turing_discounts(
                _collect_count_frequencies(ngrams), max_discounted
            )
            summary = replace(
                self.summary, discounts=[*self.summary.discounts, discounts]
            )
            routed = map_rows(
                ngrams, partial(_route_context_sums, summary, order), CELL_DDL
            )
            widths = order - 1, _n_lower_values(order) - 1, 4
            contexts = sum_by_key(
                routed, widths, partial(_compute_backoff_weights, summary, order)
            )
            materialize_at(contexts, f"{self.folder}/contexts_{order}")
            materialize_at(
                ngrams.select("address", "cell"), f"{self.folder}/ngrams_{order}"
            )
        return replace(self, summary=summary)

    def _table(self, name: str, key_width: int, n_values: int) -> ShardedTable:
        cells = self.spark.read.schema(SHARD_DDL).parquet(f"{self.folder}/{name}")
        return ShardedTable(cells, key_width, n_values)

    def _numbered(self, hashed_blocks: DataFrame) -> DataFrame:
        vocabulary = self._table("words", 1, 2)
        return checkpoint_to_parquet(
            assign_vocabulary_ids(hashed_blocks, vocabulary, self.summary.shards),
            "blocks",
        )

    def _with_statistics(
        self, blocks: DataFrame, min_order: int, max_order: int
    ) -> DataFrame:
        """Join each block with its tokens' n-gram and context statistics for the given orders."""
        joined = blocks
        for order in range(min_order, max_order + 1):
            for name, key_width, n_values, make_router in (
                (f"ngrams_{order}", order, 1, self.summary.ngram_route),
                (f"contexts_{order}", order - 1, 2, self.summary.context_route),
            ):
                table = self._table(name, key_width, n_values)
                lookup_results = table.look_up(
                    blocks, lambda block: make_router(order, TokenBlock(block)), name
                )
                joined = joined.join(
                    checkpoint_to_parquet(lookup_results, name), "block"
                )
        return joined


def _count_histogram(counts: np.ndarray, max_count: int) -> pa.Array:
    """Return a histogram of a shard's counts, with one overflow bin above ``max_count + 1``."""
    return pa.array([np.bincount(np.minimum(counts, max_count + 2))])


def _collect_count_frequencies(shards: DataFrame) -> dict[int, int]:
    return dict(
        shards.select(F.posexplode("frequencies")).groupBy("pos").sum("col").collect()
    )


def _n_lower_values(order: int) -> int:
    """Return the number of lower-order values shuffled with each n-gram.

    These are the lower-order count and its denominator. Bigrams omit the denominator because all
    unigrams share the same one.
    """
    return 1 if order == 2 else 2


def _route_ngrams(summary: ModelSummary, order: int, block: ArrowRow) -> pa.Table:
    tokens = TokenBlock(block)
    if order == 2:
        lower_stats = [tokens.word_counts.take(tokens.numbers)]
    else:
        lower_stats = summary.statistics(order - 1, tokens)[:2]
    router = summary.ngram_route(order, tokens)
    return router.send([*router.distinct(lower_stats), router.counts])


def _route_context_sums(summary: ModelSummary, order: int, shard: ArrowRow) -> pa.Table:
    *context, _, counts = unpack_cells(shard["cell"], order + 1)
    lower_counts, *denominators = unpack_cells(shard["lower"], _n_lower_values(order))
    router = ShardRouter(context, summary.shards)
    sum_columns = (
        counts,
        summary.losses(order, counts),
        lower_counts,
        summary.losses(order - 1, lower_counts),
    )
    return router.send([*router.distinct(denominators), *router.sums(sum_columns)])


def _compute_backoff_weights(
    summary: ModelSummary, order: int, shard: int, rows: np.ndarray
) -> dict:
    """Pack each context with its denominator and its backoff weight, bit-cast to int64."""
    total, discount, lower_total, lower_discount = rows[-4:]
    lower_denominator = summary.word_denominator if order == 2 else rows[order - 1]
    denominator = _context_denominator(total, discount)
    weights = _leftover_probability(denominator, total, discount)
    weights /= _leftover_probability(lower_denominator, lower_total, lower_discount)
    return {
        "cell": pack_cells([*rows[: order - 1], denominator, weights.view(np.int64)])
    }


def _score_block(summary: ModelSummary, block: ArrowRow) -> pa.Table:
    tokens = TokenBlock(block)
    smoothed_total = summary.n_tokens + BASE_SMOOTHING * (summary.n_types + 1)
    base_log_probs = np.log10((tokens.word_counts + BASE_SMOOTHING) / smoothed_total)
    katz_log_probs = np.log10(summary.probabilities(len(summary.discounts), tokens))
    return pa.table(
        {
            "doc_id": block["doc_ids"].values,
            "n_tokens": np.diff(tokens.offsets),
            "n_known": segment_sums(
                (tokens.word_counts > 0).take(tokens.numbers), tokens.offsets
            ),
            "base_score": segment_sums(
                base_log_probs.take(tokens.numbers), tokens.offsets
            ),
            "score": segment_sums(katz_log_probs, tokens.offsets),
        }
    )
