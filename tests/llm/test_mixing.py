import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.mixing import compute_damped_weights, mix_sources, to_integer_ratio
from shelfcast.llm.queries import source_mix
from shelfcast.operators.lookups import create_local_df
from tests.llm import corpus


def create_source_documents_df(spark, sizes: dict):
    sources = [source for source, n in sizes.items() for _ in range(n)]
    return create_local_df(spark, enumerate(sources), "doc_id bigint, source string")


def earliest_deadline_first(weights: dict, n_blocks: dict) -> list[str]:
    """Simulate EDF scheduling and return each slot's source, stopping when a source runs out."""
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    block_counts, schedule = Counter(), []
    while True:
        released = [
            s for s in sorted(shares) if block_counts[s] // shares[s] <= len(schedule)
        ]
        source = min(released, key=lambda s: -(-(block_counts[s] + 1) // shares[s]))
        if block_counts[source] == n_blocks[source]:
            return schedule
        block_counts[source] += 1
        schedule.append(source)


def assert_within_one_block(rows) -> None:
    source_by_slot = dict(sorted((row.slot, row.source) for row in rows))
    shares = {row.source: row.target_share for row in rows}
    block_counts = Counter()
    assert list(source_by_slot) == list(range(len(source_by_slot)))
    for slot, source in source_by_slot.items():
        block_counts[source] += 1
        assert all(
            abs(block_counts[s] - share * (slot + 1)) < 1 for s, share in shares.items()
        )
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert len({row.position for row in rows}) == len(rows)


@pytest.mark.parametrize(
    "weights", [{"a": 5, "b": 3, "c": 1}, {"a": 13} | dict.fromkeys("bcdefg", 2)]
)
def test_schedule_matches_edf_simulation(spark, weights):
    rows = mix_sources(
        create_source_documents_df(spark, dict.fromkeys(weights, 120)),
        weights,
        block_size=3,
    ).collect()
    schedule = [
        source for _, source in sorted({(row.slot, row.source) for row in rows})
    ]
    assert schedule == earliest_deadline_first(weights, dict.fromkeys(weights, 40))
    assert sorted(row.position for row in rows) == list(range(3 * len(schedule)))
    assert_within_one_block(rows)


def test_source_mix_stays_within_one_block_of_target_shares(spark, corpus_dir):
    mixed_df = source_mix(spark, corpus_dir)
    corpus.assert_native_plan(mixed_df)
    rows = mixed_df.collect()
    assert_within_one_block(rows)
    assert (
        len({row.doc_id for row in rows})
        == len(rows)
        >= 0.7 * len(corpus.read_documents(corpus_dir))
    )


def test_mix_is_independent_of_partitioning(spark, configure):
    docs_df = create_source_documents_df(spark, {"a": 300, "b": 50})
    weights = {"a": 0.7, "b": 0.3}
    expected = corpus.count_rows(mix_sources(docs_df, weights))
    configure({"spark.sql.shuffle.partitions": "1"})
    assert corpus.count_rows(mix_sources(docs_df.repartition(5), weights)) == expected
    assert corpus.count_rows(mix_sources(docs_df, weights, seed=1)) != expected


def test_upsamples_small_sources_and_pools_or_drops_unlisted_sources(spark):
    docs_df = create_source_documents_df(
        spark, {"big": 100, "x": 4, None: 6, "unwanted": 9}
    )
    weights = {"big": 1, None: 1, "unwanted": 0, "absent": 5}
    mixed_df = mix_sources(docs_df, weights, block_size=1, epochs=3)
    assert corpus.count_rows(mixed_df, "source") == {
        ("big",): 31,
        ("x",): 12,
        (None,): 18,
    }
    assert corpus.count_rows(mix_sources(docs_df, {"x": 1}), "source") == {("x",): 4}


def test_supports_weighting_by_token_count(spark):
    token_count = F.when(F.col("source") == "long", 10).otherwise(2)
    mixed_df = mix_sources(
        create_source_documents_df(spark, {"long": 100, "short": 200}),
        {"long": 1, "short": 1},
        20,
        token_count,
    )
    assert corpus.count_rows(mixed_df, "source") == {("long",): 42, ("short",): 200}


def test_damping_downsamples_only_large_source(spark):
    docs_df = create_source_documents_df(
        spark, {"hot": 1200, "a": 199, "b": 200, "stray": 1}
    )
    weights_df = compute_damped_weights(docs_df, block_size=1)
    small_sources = {"a": 199, "b": 200, "stray": 1}
    assert (
        dict(weights_df.collect())
        == {"hot": pytest.approx(400 * 3**0.5)} | small_sources
    )
    source_counts = dict(
        mix_sources(docs_df, weights_df, block_size=1)
        .groupBy("source")
        .count()
        .collect()
    )
    assert source_counts == {"hot": pytest.approx(693, abs=4)} | small_sources


def test_long_tail_sources_are_not_downsampled(spark):
    small_sources = {f"site{n}": 1 + n % 7 for n in range(1200)}
    docs_df = create_source_documents_df(spark, {"hot": 2400} | small_sources)
    rows = mix_sources(docs_df, compute_damped_weights(docs_df)).collect()
    source_counts = Counter(row.source for row in rows)
    mean_size = docs_df.count() / 1201
    assert source_counts.pop("hot") == pytest.approx((mean_size * 2400) ** 0.5, abs=8)
    assert source_counts == small_sources
    assert_within_one_block(rows)


def test_rare_sources_are_included(spark):
    docs_df = create_source_documents_df(spark, {"a": 9_000, "b": 8_999, None: 1})
    weights_df = compute_damped_weights(docs_df)
    damped_weight = pytest.approx((6_000 * 9_000) ** 0.5, abs=1)
    assert dict(weights_df.collect()) == {
        "a": damped_weight,
        "b": damped_weight,
        None: 4,
    }
    assert corpus.count_rows(
        mix_sources(docs_df, weights_df), "source"
    ) == corpus.count_rows(docs_df, "source")


def test_multi_pass_schedule_matches_edf_simulation(spark, as_if_skewed, monkeypatch):
    for name, value in {"FAN_OUT": 4, "BAND_BLOCKS": 16, "RUN_EVENTS": 7}.items():
        monkeypatch.setattr(f"shelfcast.llm.timetable.{name}", value)
    monkeypatch.setattr("shelfcast.llm.mixing._PIECE_BLOCKS", 5)
    rng = random.Random(0)
    weights = {f"site{n}": int(1_000 * 300 ** rng.random()) for n in range(30)}
    sizes = {
        source: weight // 4_000 + rng.randint(1, 4)
        for source, weight in weights.items()
    }
    rows = (
        mix_sources(create_source_documents_df(spark, sizes), weights, block_size=1)
        .orderBy("slot")
        .collect()
    )
    assert [row.source for row in rows] == earliest_deadline_first(weights, sizes)
    assert_within_one_block(rows)


def test_target_shares_are_not_rounded(spark):
    sizes = {"large": 49_936, "medium": 1_090, "small": 10, "single": 1}
    rows = mix_sources(
        create_source_documents_df(spark, sizes), sizes, block_size=1
    ).collect()
    assert Counter(row.source for row in rows) == sizes
    shares = {source: n / sum(sizes.values()) for source, n in sizes.items()}
    assert {row.source: row.target_share for row in rows} == shares
    assert_within_one_block(rows)


def test_rejects_invalid_weights(spark):
    docs_df = create_source_documents_df(spark, {"a": 1, "b": 1})
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs_df, {"a": -1, "b": -1})
    with pytest.raises(ValueError, match="too far apart"):
        mix_sources(docs_df, {"a": 1, "b": 1e-20})


def test_to_integer_ratio_is_exact():
    assert to_integer_ratio([0.5, 0.3, 0.2]) == [5, 3, 2]
    assert to_integer_ratio([10, 20, 40, 0]) == [1, 2, 4, 0]
    assert to_integer_ratio([9_999, 1]) == [9_999, 1]
    assert to_integer_ratio([10_000, 1]) == [10_000, 1]
    assert Fraction(*to_integer_ratio([2**0.5, 1])) == Fraction(str(2**0.5))


def test_handles_edge_case_ids_and_conflicting_columns(spark):
    documents = corpus.make_documents_with_edge_case_ids()
    docs_df = corpus.create_documents_df(spark, documents).withColumn(
        "source", F.lit("web")
    )
    mixed_df = mix_sources(corpus.with_conflicting_columns(docs_df, "slot"), {"web": 1})
    corpus.assert_conflicting_columns_preserved(mixed_df)
    assert corpus.count_rows(mixed_df, "doc_id", "text") == Counter(documents)
    assert_within_one_block(mixed_df.collect())
