import base64
import random
import textwrap
from collections import Counter

from shelfcast.llm.quality import QualityRules, evaluate_quality
from shelfcast.llm.queries import quality_verdicts
from tests.llm import corpus
from tests.support import get_test_data_dir


def reference_word_metrics(text: str | None) -> tuple:
    words = corpus.split_words(text)
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_word_metrics_match_brute_force(spark, corpus_dir):
    rows = quality_verdicts(spark, corpus_dir).collect()
    expected = [
        (id_, *reference_word_metrics(text))
        for id_, text in corpus.read_documents(corpus_dir)
    ]
    assert Counter(row[:7] for row in rows) == Counter(expected)
    assert all(
        row.kept == (row.reason is None) and not (row.kept and row.base_failed)
        for row in rows
    )


def test_compression_filter_rejects_low_quality_text_missed_by_word_rules(spark):
    # Synthetic low-quality text: templated log messages, random bytes, and both concatenated.
    log_text = "".join(
        f"request number {n} was served from the cache " for n in range(300)
    )
    noise = base64.encodebytes(random.Random(0).randbytes(9000)).decode()
    texts = [
        corpus.generate_paragraph(1, 25),
        corpus.generate_paragraph(2, 9000),
        log_text,
        noise,
        log_text + noise,
        None,
    ]
    quality_df = evaluate_quality(
        corpus.create_documents_df(spark, enumerate(texts))
    ).orderBy("doc_id")
    expected_reasons = [
        None,
        None,
        "repetitive",
        "incompressible",
        "odd_chunks",
        "too_few_words",
    ]
    assert [row.reason for row in quality_df.collect()] == expected_reasons


def test_short_random_text_is_rejected(spark):
    # Synthetic low-quality text: base64-encoded random bytes, split into words.
    noise = base64.b64encode(random.Random(0).randbytes(1500)).decode()
    texts = [" ".join(textwrap.wrap(noise, 8))[:n] for n in (200, 256, 512, 1024, 1500)]
    quality_df = evaluate_quality(corpus.create_documents_df(spark, enumerate(texts)))
    assert corpus.count_rows(quality_df, "reason") == {("incompressible",): len(texts)}


def test_short_cjk_text_has_higher_compression_ratio_limit(spark):
    # Synthetic words sampled from 2,000 distinct CJK ideographs.
    rng = random.Random(0)
    chars = "".join(chr(0x4E00 + 7 * rng.randrange(2000)) for _ in range(78))
    text = " ".join(textwrap.wrap(chars, 3))
    result = evaluate_quality(corpus.create_documents_df(spark, [(0, text)])).first()
    assert result.kept
    assert result.compression_ratio > QualityRules().band(len(text.encode()))[1]


def test_compression_ratio_bounds_decrease_with_length():
    (short_low, short_high), (long_low, long_high) = map(
        QualityRules().band, (300, 30_000)
    )
    assert long_low < short_low < long_high < short_high


def test_documents_labelled_high_quality_pass_compression_filter(spark):
    data_dir = get_test_data_dir("sf0.1")
    high_quality_df = spark.read.parquet(f"{data_dir}/labels.parquet").where(
        "quality = 1"
    )
    quality_df = (
        quality_verdicts(spark, data_dir)
        .join(high_quality_df, "doc_id")
        .where("not base_failed")
    )
    assert quality_df.selectExpr("avg(int(kept))").first()[0] > 0.999


def test_handles_edge_case_ids_and_conflicting_columns(spark):
    documents = corpus.make_documents_with_edge_case_ids()
    quality_df = evaluate_quality(
        corpus.with_conflicting_columns(
            corpus.create_documents_df(spark, documents), "Kept"
        )
    )
    corpus.assert_conflicting_columns_preserved(quality_df)
    assert corpus.count_rows(quality_df, "doc_id", "kept") == Counter(
        (id_, bool(text)) for id_, text in documents
    )
