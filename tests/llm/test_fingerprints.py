import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import fingerprints
from shelfcast.llm.fingerprints import (
    delete,
    compute_fingerprint,
    from_hex,
    insert,
    estimate_similarity,
    to_hex,
)
from shelfcast.operators.lookups import create_local_df
from tests.llm import corpus


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    texts = [
        "a\nb",
        "b\n\na\n",
        "a\nb\na",
        "a\na\nb",
        "ab",
        "a \nb",
        "a\n" * (1 << 16) + "a\nb",
    ]
    documents = [
        *enumerate(texts),
        *corpus.make_edge_case_documents(),
        *corpus.make_documents_with_edge_case_ids(),
    ]
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, documents)
    )
    fingerprints_df = docs_df.select("text", to_hex(compute_fingerprint("text")))
    corpus.assert_native_plan(fingerprints_df)
    pairs = {
        (tuple(sorted(filter(None, (text or "").split("\n")))), hex_digest)
        for text, hex_digest in fingerprints_df.collect()
    }
    assert (
        len(pairs) == len(dict(pairs)) == len({hex_digest for _, hex_digest in pairs})
    )
    assert dict(pairs)[()] == "0" * (
        fingerprints.NUM_DIMENSIONS * fingerprints.DIMENSION_BITS // 4
    )


def test_deserialized_fingerprint_supports_incremental_insert_and_delete(spark):
    docs_df = corpus.create_documents_df(spark, corpus.make_edge_case_documents())
    original = from_hex(to_hex(compute_fingerprint("text")))
    added_text = F.lit("new one\nand another")
    extended = compute_fingerprint(F.concat_ws("\n", added_text, "text"))
    checks_df = docs_df.select(
        insert(original, added_text) == extended,
        delete(extended, added_text) == original,
    )
    assert set(corpus.count_rows(checks_df)) == {(True, True)}


@pytest.mark.parametrize("shared", [0, 5, 15, 20])
def test_similarity_estimates_fraction_of_shared_paragraphs(spark, shared):
    def make_text(pair_id: int, side: str) -> str:
        return "\n".join(f"{pair_id} {n} {side * (n >= shared)}" for n in range(20))

    pairs_df = create_local_df(
        spark,
        [(make_text(n, "a"), make_text(n, "b")) for n in range(60)],
        "a string, b string",
    )
    similarities = [
        row[0]
        for row in pairs_df.select(
            estimate_similarity(compute_fingerprint("a"), compute_fingerprint("b"))
        ).collect()
    ]
    assert np.mean(similarities) == pytest.approx(shared / 20, abs=0.07)
    assert all(
        0 <= value <= 1 and (value == 1) == (shared == 20) for value in similarities
    )


def test_empty_text_is_similar_only_to_empty_text(spark):
    rows = [(None, ""), ("", "text")]
    similarity = estimate_similarity(compute_fingerprint("a"), compute_fingerprint("b"))
    pairs_df = create_local_df(spark, rows, "a string, b string")
    assert [row[0] for row in pairs_df.select(similarity).collect()] == [1, 0]
    assert pairs_df.limit(0).select(similarity).collect() == []
