import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.katz import KatzModel
from shelfcast.llm.packed import to_cells, unpack_cells
from shelfcast.llm.queries import language_model_scores
from tests.llm import corpus


def tokenize(text: str | None) -> list[str]:
    return [*corpus.split_words(corpus.lower(text)), " end"]


class ReferenceKatzModel:
    """In-memory reference implementation of the textbook Katz backoff formulas."""

    def __init__(self, texts, order: int, k: int = 5) -> None:
        self.order = order
        self.k = k
        self.followers = defaultdict(Counter)
        for text in texts:
            for ngram in self.ngrams(text):
                for start in range(order):
                    self.followers[ngram[start:-1]][ngram[-1]] += 1
        self.n = Counter(
            (len(h), c) for h, counts in self.followers.items() for c in counts.values()
        )
        self.context = cache(self.context)

    def ngrams(self, text):
        padded = [" start"] * (self.order - 1) + tokenize(text)
        return zip(*(padded[offset:] for offset in range(self.order)))

    def discounted(self, history_len: int, c: int) -> float:
        n, k = self.n, self.k
        if c > k or (k + 1) * n[history_len, k + 1] >= n[history_len, 1]:
            return c
        correction = (k + 1) * n[history_len, k + 1] / n[history_len, 1]
        discount = (
            (c + 1) * n[history_len, c + 1] / (c * n[history_len, c]) - correction
        ) / (1 - correction)
        return c * discount if 0 < discount < 1 else c

    def context(self, history: tuple) -> tuple[dict, float]:
        counts = self.followers[history]
        discounted_counts = {
            word: self.discounted(len(history), c) for word, c in counts.items()
        }
        total = counts.total() + (discounted_counts == dict(counts))
        lower_order_mass = (
            sum(self.probability((*history[1:], word)) for word in counts)
            if history
            else 0
        )
        return {w: c / total for w, c in discounted_counts.items()}, (
            1 - sum(discounted_counts.values()) / total
        ) / (1 - lower_order_mass)

    def probability(self, ngram: tuple) -> float:
        probabilities, backoff_weight = self.context(ngram[:-1])
        return probabilities.get(ngram[-1]) or backoff_weight * (
            self.probability(ngram[1:]) if ngram[1:] else 1
        )

    def score(self, text) -> float:
        return sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))


def test_report_matches_reference_model(spark, corpus_dir):
    texts = dict(corpus.read_documents(corpus_dir))
    training = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 10
    }
    reference = ReferenceKatzModel(training.values(), 2)
    unigram_counts = reference.followers[()]
    total = unigram_counts.total()
    rows = language_model_scores(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        token_counts = np.array(
            [unigram_counts[token] for token in tokenize(texts[row.doc_id])]
        )
        assert row[1:5] == (
            row.doc_id not in training,
            len(token_counts),
            (token_counts > 0).sum(),
            total,
        )
        expected_base_score = np.log10(
            (token_counts + 0.1) / (total + 0.1 * (len(unigram_counts) + 1))
        ).sum()
        assert row.base_score == pytest.approx(expected_base_score, rel=1e-12)
        assert row.score == pytest.approx(reference.score(texts[row.doc_id]), rel=1e-6)


@pytest.mark.parametrize("order", [1, 4])
def test_other_ngram_orders_match_reference_across_blocks_and_shards(
    spark, as_if_skewed, monkeypatch, tmp_path, order
):
    monkeypatch.setattr("shelfcast.llm.katz.SHARD_TOKENS", 1000)
    monkeypatch.setattr("shelfcast.llm.ngram_tables.BLOCKS_PER_LANE", 2)
    training = [
        (n, " ".join(word[:2] for word in corpus.generate_words(n, 150)))
        for n in range(40)
    ]
    training += corpus.make_documents_with_edge_case_ids()
    KatzModel.fit(
        corpus.create_documents_df(spark, training),
        order,
        folder=str(tmp_path / "model"),
    )

    documents = [*training, (90, "be co unheard be be di"), (91, None)]
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, documents), "score", "block"
    )
    scores = KatzModel.load(spark, str(tmp_path / "model")).score(docs_df).collect()
    reference = ReferenceKatzModel([text for _, text in training], order)
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in documents
    )
    expected = sorted(reference.score(text) for _, text in documents)
    assert sorted(row.score for row in scores) == pytest.approx(expected, rel=1e-6)


def test_reference_probabilities_sum_to_one_for_any_context():
    reference = ReferenceKatzModel(
        [corpus.generate_paragraph(n, 200) for n in range(30)] + ["always this"] * 9, 3
    )
    vocabulary = [*reference.followers[()], "unknown"]
    for history in [
        *list(reference.followers)[:40],
        ("always", "this"),
        ("never", "seen"),
    ]:
        assert sum(
            reference.probability((*history, word)) for word in vocabulary
        ) == pytest.approx(1)


def test_held_out_text_scores_higher_than_reversed_text(spark):
    def make_tokens(seed: int) -> list[str]:
        return [
            token
            for word in corpus.generate_words(seed, 100)
            for token in (word[:4], word[:4] + "ish")
        ]

    model = KatzModel.fit(
        corpus.create_documents_df(
            spark, [(n, " ".join(make_tokens(n))) for n in range(60)]
        )
    )
    held_out = enumerate(
        [" ".join(make_tokens(99)), " ".join(reversed(make_tokens(99)))]
    )
    forward_row, reversed_row = (
        model.score(corpus.create_documents_df(spark, held_out))
        .orderBy("doc_id")
        .collect()
    )
    assert (
        forward_row.score
        > forward_row.base_score
        == pytest.approx(reversed_row.base_score)
    )
    assert reversed_row.base_score > reversed_row.score


@settings(max_examples=100)
@given(
    st.lists(
        st.tuples(*[st.integers(0, 2) | st.integers(0, 2**63 - 1)] * 3), min_size=1
    )
)
def test_packed_rows_round_trip(rows):
    matrix = np.array(rows * 3000, np.int64).T
    cells = to_cells(matrix, np.arange(matrix.shape[1]) // 2500, sender=0)["cell"]
    assert np.array_equal(unpack_cells(cells, 3), matrix)
    assert np.array_equal(unpack_cells(cells[1], 3), matrix[:, 2500:5000])
