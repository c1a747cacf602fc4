import random
import re
from collections import Counter

import pytest

from shelfcast.llm.license_templates import (
    BASE_PHRASES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from shelfcast.llm.licenses import (
    inverse_document_frequencies,
    build_rare_word_index,
    scan_licenses,
)
from shelfcast.llm.queries import license_labels
from tests.llm import corpus

TEMPLATES = BASE_PHRASES + NOTICE_TEMPLATES


def split_words(text: str | None) -> list[str]:
    return re.findall("[0-9a-z\x80-\U0010ffff]+", corpus.lower(text))


def notices(text: str | None, templates) -> list[tuple]:
    """Find license notices by brute force, trying every template at every start offset."""
    words, matches = split_words(text), []
    for template_id, template in enumerate(templates):
        template_words, key_phrases = template.words, template.key_phrases
        for start in range(-len(template_words), len(words)):
            positions = [
                i
                for i in range(start, start + len(template_words))
                if 0 <= i < len(words)
            ]
            match_ratio = sum(
                words[i] == template_words[i - start] for i in positions
            ) / len(template_words)
            passage = f" {' '.join(words[i] for i in positions)} "
            if match_ratio >= template.min_share and all(
                f" {phrase} " in passage for phrase in key_phrases
            ):
                matches.append((template_id, template.label, start, match_ratio))
    return matches


def test_base_phrases_match_brute_force(spark, corpus_dir):
    phrases = {
        "cc-by": "cc by",
        "gpl": "general public license",
        "reserved": "all rights reserved",
    }
    expected = []
    for doc_id, text in corpus.read_documents(corpus_dir):
        words = split_words(text)
        label_by_position = {
            i: label
            for label, phrase in phrases.items()
            for i in range(len(words))
            if " ".join(words[i : i + phrase.count(" ") + 1]) == phrase
        }
        position_bounds = min(label_by_position, default=None), max(
            label_by_position, default=None
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(label_by_position),
                *position_bounds,
                ",".join(sorted({*label_by_position.values()})),
            )
        )
    report_df = license_labels(spark, corpus_dir)
    corpus.assert_native_plan(report_df)
    rows = report_df.collect()
    assert Counter(row[:6] for row in rows) == Counter(expected)
    for row in rows:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0.75 <= row.score <= 1 if row.labels else row.score == 0


@pytest.mark.parametrize("idf", [None, {}])
def test_index_finds_all_fuzzy_matches_regardless_of_idf(spark, idf):
    # Synthetic notices with words randomly replaced or truncated.
    rng = random.Random(1)
    templates = (*TEMPLATES, LicenseTemplate("single", "Copyleft"))
    texts = [
        " ".join(
            word if rng.random() < 0.88 else "blot"
            for template in rng.sample(templates, 3)
            for word in template.words[rng.randrange(2) :]
        )
        for _ in range(80)
    ]
    rows = scan_licenses(
        corpus.create_documents_df(spark, enumerate(texts)), templates, idf
    ).collect()
    assert sum(len(row.notices) for row in rows) > 100
    for row in rows:
        assert [tuple(notice) for notice in row.notices] == notices(row.text, templates)


def test_key_phrases_distinguish_similar_licenses(spark):
    header = (
        " * under the terms of the GNU {}General Public License as published by\n"
        " * the Free Software Foundation, either version {} of the License, or"
    )
    expected_labels = {
        header.format("", 3): {"gpl", "gpl-3.0"},
        header.format("", 2): {"gpl", "gpl-2.0"},
        header.format("Lesser ", 3): {"gpl", "lgpl"},
        "Released under the MIT License.": {"mit"},
        "The MIT License (MIT)": {"mit"},
        "Released under the new license, mit freundlichen Grüßen": set(),
        "Licensed under the Apache License, Version 2.0.": {"apache-2.0"},
        "Licensed under CC BY-NC 4.0.": {"cc-by", "cc-by-nc"},
    }
    rows = scan_licenses(
        corpus.create_documents_df(spark, enumerate(expected_labels))
    ).collect()
    assert {
        row.text: {notice.label for notice in row.notices} for row in rows
    } == expected_labels


def test_frequent_words_are_not_indexed(spark):
    docs_df = corpus.create_documents_df(
        spark, enumerate(["all of the public", "the rights", "all", None])
    )
    index = build_rare_word_index(
        BASE_PHRASES, inverse_document_frequencies(docs_df, BASE_PHRASES)
    )
    assert index.keys() == {"cc", "by", "general", "license", "rights", "reserved"}


def test_handles_edge_case_ids_and_conflicting_columns(spark):
    documents = corpus.make_documents_with_edge_case_ids()
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, documents), "notices", "word"
    )
    scanned_df = scan_licenses(docs_df)
    corpus.assert_conflicting_columns_preserved(scanned_df)
    expected = Counter((doc_id, len(split_words(text))) for doc_id, text in documents)
    assert corpus.count_rows(scanned_df, "doc_id", "n_words") == expected
