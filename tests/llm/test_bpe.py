import hashlib
import itertools
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm.bpe import DEFAULT_FILE, BytePairCodec
from shelfcast.llm.bpe_stream import (
    Decoder,
    Encoder,
    Vocabulary,
    compute_required_lookahead,
)
from shelfcast.llm.queries import token_round_trip
from tests.llm import corpus

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
FRAGMENTS = [
    *"al'svre1=- \n\té中\U0001f600՘\x85\x1c",
    "<|endoftext|>",
    "<|end",
    "'ll",
    "ÃÂ",
]
FRAGMENT_RUNS = st.lists(
    st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 33, 300]))
)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(TOKENIZER_DIR / DEFAULT_FILE))


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(Vocabulary((TOKENIZER_DIR / DEFAULT_FILE).read_bytes()))


def encode(encoder: Encoder, text: str, chunk_size: int) -> list[int]:
    chunks = (
        text[start : start + chunk_size] for start in range(0, len(text), chunk_size)
    )
    return np.frombuffer(b"".join(encoder.encode(chunks)), np.uint32).tolist()


def test_report_matches_tokenizers_library(spark, corpus_dir, library):
    doc_ids, texts = [], []
    for doc_id, text in corpus.read_documents(corpus_dir):
        doc_ids.append(doc_id)
        texts.append(text or "")
    expected = [
        (
            doc_id,
            len(encoding.ids),
            hashlib.sha256(np.array(encoding.ids, "<u4")).hexdigest(),
            hashlib.sha256(
                library.decode(encoding.ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for doc_id, encoding in zip(
            doc_ids, library.encode_batch(texts, add_special_tokens=False)
        )
    ]
    assert corpus.count_rows(token_round_trip(spark, corpus_dir)) == Counter(expected)


@settings(max_examples=400)
@given(runs=FRAGMENT_RUNS, chunk=st.sampled_from([1, 2, 3, 7, 50, 1000]))
def test_encoding_is_independent_of_chunk_size(encoder, library, runs, chunk):
    text = "".join(fragment * repeats for fragment, repeats in runs)
    assert (
        encode(encoder, text, chunk)
        == library.encode(text, add_special_tokens=False).ids
    )


def test_unicode_pretokenization_matches_library(encoder, library):
    code_points = (
        code_point
        for code_point in range(0, 0x34000, 11)
        if not 0xD800 <= code_point < 0xE000
    )
    text = "".join(
        f"a{chr(code_point)}'s{chr(code_point)}1" for code_point in code_points
    )
    assert (
        encode(encoder, text, 4096)
        == library.encode(text, add_special_tokens=False).ids
    )


def test_word_longer_than_merge_window_matches_library(encoder, library):
    text = "".join(corpus.generate_words("unbroken", 20_000))
    assert (
        encode(encoder, text, 999) == library.encode(text, add_special_tokens=False).ids
    )


def test_unbounded_word_is_emitted_with_bounded_delay(encoder):
    chunk_counter = itertools.count()
    emitted_bytes = 0
    for id_buffer in itertools.islice(
        encoder.encode("therefore" for _ in chunk_counter), 2000
    ):
        tokens = np.frombuffer(id_buffer, np.uint32)
        emitted_bytes += sum(
            len(encoder.vocabulary.token_bytes[token]) for token in tokens
        )
    assert (
        0
        <= len("therefore") * next(chunk_counter) - emitted_bytes
        < 2 * encoder.vocabulary.lookahead + 100
    )


def test_lookahead_accounts_for_chained_merges():
    # Whether "d" can merge with "c" depends on whether "e" follows it, and so on back to "a".
    merges = [("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]
    assert compute_required_lookahead(merges) == 4
    assert compute_required_lookahead(merges[::-1]) == 1
    with pytest.raises(ValueError, match="after a merge that uses it"):
        compute_required_lookahead([("ab", "c"), ("a", "b")])


@settings(max_examples=200)
@given(ids=st.lists(st.integers(90, 260) | st.integers(50_000, 50_300)))
def test_incremental_decoding_of_invalid_utf8_matches_library(encoder, library, ids):
    decoded = Decoder(encoder.vocabulary).decode(np.array([token]) for token in ids)
    assert "".join(decoded) == library.decode(ids, skip_special_tokens=False)


def test_encoded_column_round_trips_through_parquet(spark, tmp_path):
    documents = (
        corpus.make_edge_case_documents() + corpus.make_documents_with_edge_case_ids()
    )
    codec = BytePairCodec(spark)
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, documents), "ids"
    )
    docs_df.withColumn("ids", codec.encode("text")).write.parquet(str(tmp_path / "ids"))
    decoded_df = spark.read.parquet(str(tmp_path / "ids")).select(
        "doc_id", codec.decode("ids")
    )
    assert corpus.count_rows(decoded_df) == Counter(
        (doc_id, text or "") for doc_id, text in documents
    )
    invalid_ids_df = spark.sql(
        "select * from values (array(64, null, -5, 65)), (null) as odd(ids)"
    )
    assert corpus.count_rows(invalid_ids_df.select(codec.decode("ids"))) == {
        ("ab",): 1,
        ("",): 1,
    }


def test_invalid_utf8_bytes_are_replaced(spark):
    # The string deliberately contains an invalid UTF-8 byte.
    malformed_df = spark.sql("select string(x'61ff62') as text")
    assert (
        malformed_df.select(BytePairCodec(spark).round_trip("text")).first()[0].decoded
        == "a\ufffdb"
    )


def test_rejects_unsupported_tokenizer_types():
    with pytest.raises(ValueError, match="only plain byte-level BPE"):
        Vocabulary((TOKENIZER_DIR / "word_bpe_49k.json").read_bytes())
