import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfcast.llm.bpe import DEFAULT_FILE
from shelfcast.llm.runtime import checkpoint_to_parquet
from tests.llm import corpus


def test_each_stage_transforms_documents_and_preserves_columns(spark, tmp_path):
    footer = corpus.generate_paragraph("footer", 8)
    article = corpus.generate_words("article", 300)
    clean_docs = [
        (n, f"{corpus.generate_paragraph(n, 60)}\n{footer}") for n in range(140)
    ]
    low_quality_docs = [(200, "buy now " * 50), (201, None), (202, "too short")]
    duplicates = [(300 + n, corpus.generate_paragraph("copied", 60)) for n in range(3)]
    near_duplicates = [
        (400 + n, corpus.replace_words(article, 50 * n)) for n in range(3)
    ]
    data_dir = corpus.write_documents(
        tmp_path,
        [*clean_docs, *low_quality_docs, *duplicates, *near_duplicates, clean_docs[0]],
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs_df = corpus.with_conflicting_columns(docs_df, "kept", "n_dropped", "position")

    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        input_columns = docs_df.columns
        docs_df = checkpoint_to_parquet(stage(spark, docs_df, data_dir), name)
        assert docs_df.columns == input_columns or stage is corpus_pipeline.tokenize
        corpus.assert_conflicting_columns_preserved(docs_df)
        stage_outputs.append(docs_df.collect())
    quality_ids, line_dedup_ids, doc_dedup_ids, mixed_ids, tokenized_ids = (
        [row.doc_id for row in rows] for rows in stage_outputs
    )

    assert set(quality_ids) == {
        id_ for id_, _ in clean_docs + duplicates + near_duplicates
    }
    assert set(quality_ids) - set(line_dedup_ids) == {300, 301}
    assert [row.doc_id for row in stage_outputs[1] if footer in row.text] == [139]
    assert all(row.n_chars == len(row.text) for row in stage_outputs[1])
    assert sorted(doc_dedup_ids) == [*range(140), 302, 400]
    assert set(mixed_ids) < set(doc_dedup_ids) and sorted(tokenized_ids) == sorted(
        mixed_ids
    )
    assert {row.source for row in stage_outputs[2] if row.doc_id not in mixed_ids} == {
        "web"
    }
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_FILE)
    )
    text_by_id = {row.doc_id: row.text for row in stage_outputs[3]}
    assert all(
        row.lossless
        and row.token_ids == reference_tokenizer.encode(text_by_id[row.doc_id]).ids
        for row in stage_outputs[4]
    )


@pytest.mark.parametrize(
    "documents",
    [
        corpus.make_edge_case_documents() + corpus.make_documents_with_edge_case_ids(),
        [],
    ],
    ids=["odd", "empty"],
)
def test_pipeline_runs_end_to_end_on_edge_case_inputs(spark, tmp_path, documents):
    result_df = corpus_pipeline.run_pipeline(
        spark, corpus.write_documents(tmp_path, documents)
    )
    assert result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "n_tokens",
        "token_ids",
        "lossless",
    ]
    assert set(corpus.count_rows(result_df, "lossless")) == (
        {(True,)} if documents else set()
    )
