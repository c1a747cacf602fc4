import hashlib
import random
from collections import Counter

import pytest

from shelfcast.llm.queries import repeated_passages
from shelfcast.llm.substrings import DifferenceCover, remove_repeated_passages
from tests.llm import corpus


def reference_retained_words(documents, window: int = 50) -> list[tuple]:
    """Return (id, word count, retained text) per document by brute force over all windows."""
    tokenized_docs = [(id_, corpus.split_words(text)) for id_, text in documents]

    def hash_windows(id_, words):
        starts = range(len(words) - window + 1) if id_ is not None else []
        return [(start, hash(tuple(words[start : start + window]))) for start in starts]

    min_id_by_hash = {}
    for id_, words in tokenized_docs:
        for _, window_hash in hash_windows(id_, words):
            min_id_by_hash[window_hash] = min(id_, min_id_by_hash.get(window_hash, id_))
    rows = []
    for id_, words in tokenized_docs:
        keep_mask = [True] * len(words)
        for start, window_hash in hash_windows(id_, words):
            if min_id_by_hash[window_hash] < id_:
                keep_mask[start : start + window] = [False] * window
        rows.append(
            (id_, len(words), " ".join(w for w, keep in zip(words, keep_mask) if keep))
        )
    return rows


def collect_results(df) -> Counter:
    return Counter(
        (r.doc_id, r.n_words, " ".join(corpus.split_words(r.text)))
        for r in df.collect()
    )


def test_report_matches_brute_force(spark, corpus_dir):
    expected = [
        (
            id_,
            n_words,
            n_words - len(corpus.split_words(retained_text)),
            hashlib.sha256(retained_text.encode()).hexdigest(),
        )
        for id_, n_words, retained_text in reference_retained_words(
            corpus.read_documents(corpus_dir)
        )
    ]
    assert corpus.count_rows(repeated_passages(spark, corpus_dir)) == Counter(expected)


@pytest.mark.parametrize("length", [49, 50])
def test_detects_duplicate_passage_at_every_offset_pair(spark, length):
    documents = []
    for pair_id in range(31 * 31):
        passage = [f"{pair_id}-{n}" for n in range(length)]
        for copy_index, offset in enumerate(divmod(pair_id, 31)):
            prefix = [f"lead{pair_id}-{copy_index}-{n}" for n in range(offset)]
            documents.append((pair_id + 1000 * copy_index, " ".join(prefix + passage)))
    deduped_df = remove_repeated_passages(
        corpus.create_documents_df(spark, sorted(documents))
    )
    removal_counts = corpus.count_rows(
        deduped_df.selectExpr("doc_id >= 1000", "n_removed")
    )
    assert removal_counts == {(False, 0): 961, (True, 50 if length == 50 else 0): 961}


def test_removes_overlapping_matches_across_many_documents(spark, as_if_skewed):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(150)]
    documents = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    cover = DifferenceCover(7, (0, 1, 3))
    deduped_df = remove_repeated_passages(
        corpus.create_documents_df(spark, documents), 14, cover
    )
    assert collect_results(deduped_df) == Counter(
        reference_retained_words(documents, 14)
    )


def test_preserves_whitespace_outside_removed_spans(spark):
    passage = corpus.generate_paragraph("passage", 55)
    docs_df = corpus.create_documents_df(
        spark, [(1, passage), (2, f" Title\n\n{passage}\nmid\tdle {passage}")]
    )
    row = remove_repeated_passages(docs_df).where("doc_id = 2").first()
    assert row.text == " Title\n\nmid\tdle "
    assert [tuple(span) for span in row.removed_spans] == [(1, 56), (58, 113)]


def test_handles_edge_case_ids_and_conflicting_columns(spark):
    documents = corpus.make_documents_with_edge_case_ids()
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, documents), "N_Words"
    )
    deduped_df = remove_repeated_passages(docs_df)
    corpus.assert_conflicting_columns_preserved(deduped_df)
    assert collect_results(deduped_df) == Counter(reference_retained_words(documents))


def test_rejects_invalid_difference_cover():
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCover(7, (0, 1, 2))
