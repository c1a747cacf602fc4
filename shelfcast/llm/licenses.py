"""License notice detection using a positional inverted index of each template's rarest words.

The index maps the template words with the highest inverse document frequency (IDF) to postings of
(template, position). When a text contains an indexed word, each posting implies a start offset for
its template. Offsets implied by at least two postings become candidates, which are verified against
the full wording and its required phrases. Matching uses only row-level Spark expressions.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.columns import (
    PassthroughColumns,
    ascii_lower,
    bind,
    typed_literal,
    coalesce_empty,
)
from shelfcast.llm.license_templates import (
    BASE_PHRASES,
    NOTICE_TEMPLATES,
    WORD_PATTERN,
    LicenseTemplate,
)

# Each candidate is encoded as one integer so that sorting makes duplicates adjacent:
# template_id * stride + stride // 2 + start. The start is negative if leading words are missing.
_CANDIDATE_KEY_STRIDE = 1 << 32
_TEMPLATES_DDL = "array<struct<label string, words array<string>, key_phrases array<string>, min_words int>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = BASE_PHRASES + NOTICE_TEMPLATES,
    idf: Mapping[str, float] | None = None,
) -> DataFrame:
    """Add ``n_words`` and ``notices``, an array of all template matches in each text.

    Each notice holds the ``template`` index, its ``label``, the ``start`` word offset, and a
    ``score``: the fraction of template words found in position. A null or empty text has no
    notices.

    ``idf`` is computed from ``docs`` if not provided. It only affects how many candidates are
    verified: enough words are indexed that no notice is missed. The texts are never shuffled.
    """
    passthrough = PassthroughColumns(docs, "text")
    if idf is None:
        idf = inverse_document_frequencies(passthrough.rows, templates)

    def scan_words(words: Column) -> Column:
        notices = _verify_candidates(
            words, _find_candidates(words, templates, idf), templates
        )
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"), notices.alias("notices")
        )

    scanned = passthrough.rows.select(
        "*", F.inline(F.transform(F.array(_tokenize_text()), scan_words))
    )
    return passthrough.restore(
        scanned, n_words=F.col("n_words"), notices=F.col("notices")
    )


def inverse_document_frequencies(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> dict[str, float]:
    """Compute the smoothed IDF of each template word over all documents."""
    vocabulary = sorted({word for template in templates for word in template.words})
    matched_words = F.array_distinct(
        F.filter(_tokenize_text(), lambda word: word.isin(vocabulary))
    )
    # Append an empty-string sentinel to every document; its count is the number of documents.
    doc_words = docs.select(F.explode(F.array_append(matched_words, "")).alias("word"))
    doc_freqs = dict(doc_words.groupBy("word").count().collect())
    return {
        word: math.log((1 + doc_freqs.get("", 0)) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def build_rare_word_index(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> dict[str, list[tuple[int, int]]]:
    """Map each template's rarest words to their (template, position) postings.

    Each template indexes two more words than a match may omit, so every match hits at least two
    postings. If a single word is enough to match, its posting is duplicated to reach that minimum.
    """
    postings = defaultdict(list)
    for template_id, template in enumerate(templates):
        words = template.words
        positions_by_idf = sorted(
            range(len(words)), key=lambda i: -idf.get(words[i], math.inf)
        )
        for position in positions_by_idf[: len(words) - template.min_words + 2]:
            postings[words[position]] += [(template_id, position)] * (
                1 + (template.min_words == 1)
            )
    return dict(postings)


def _tokenize_text() -> Column:
    return F.regexp_extract_all(
        ascii_lower(coalesce_empty("text")), F.lit(WORD_PATTERN), 0
    )


def _find_candidates(
    words: Column, templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> Column:
    """Return the encoded (template, start) candidates supported by at least two postings."""
    key_offsets = {
        word: [
            template_id * _CANDIDATE_KEY_STRIDE + _CANDIDATE_KEY_STRIDE // 2 - position
            for template_id, position in postings
        ]
        for word, postings in build_rare_word_index(templates, idf).items()
    }
    index = typed_literal(key_offsets, "map<string, array<bigint>>")

    def get_candidate_keys(word: Column, i: Column) -> Column:
        return F.when(
            word.isin(list(key_offsets)),
            F.transform(index[word], lambda offset: offset + i),
        )

    def find_duplicates(sorted_keys: Column) -> Column:
        return F.array_distinct(
            F.filter(sorted_keys, lambda key, i: key == F.get(sorted_keys, i + 1))
        )

    return bind(
        F.sort_array(
            F.flatten(F.array_compact(F.transform(words, get_candidate_keys)))
        ),
        find_duplicates,
    )


def _verify_candidates(
    words: Column, candidates: Column, templates: Sequence[LicenseTemplate]
) -> Column:
    template_records = [
        {
            "label": template.label,
            "words": template.words,
            "key_phrases": [f" {phrase} " for phrase in template.key_phrases],
            "min_words": template.min_words,
        }
        for template in templates
    ]
    template_lookup = typed_literal(template_records, _TEMPLATES_DDL)

    def verify_candidate(candidate: Column) -> Column:
        template_id = F.shiftright(
            candidate, _CANDIDATE_KEY_STRIDE.bit_length() - 1
        ).cast("int")
        start = (candidate % _CANDIDATE_KEY_STRIDE - _CANDIDATE_KEY_STRIDE // 2).cast(
            "int"
        )
        template = template_lookup[template_id]
        passage = F.transform(template.words, lambda _, i: F.get(words, start + i))
        padded_passage = F.concat(F.lit(" "), F.array_join(passage, " "), F.lit(" "))
        has_key_phrases = F.forall(
            template.key_phrases, lambda phrase: padded_passage.contains(phrase)
        )
        n_matched = F.size(
            F.filter(template.words, lambda word, i: word == F.get(words, start + i))
        )
        return F.when(
            (n_matched >= template.min_words) & has_key_phrases,
            F.struct(
                template_id.alias("template"),
                template.label.alias("label"),
                start.cast("bigint").alias("start"),
                (n_matched / F.size(template.words)).alias("score"),
            ),
        )

    return F.array_compact(F.transform(candidates, verify_candidate))
