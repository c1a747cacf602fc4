import hashlib
from collections import Counter, defaultdict

import pytest

from shelfcast.llm.line_index import LineIndex
from shelfcast.llm.lines import deduplicate_lines
from shelfcast.llm.queries import shared_lines
from tests.llm import corpus


def reference_remove_shared_lines(documents) -> list[tuple]:
    def normalize(line: str) -> str:
        return corpus.lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in documents:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= 20:
                doc_ids_by_line[normalize(line)].add(doc_id)
    rows = []
    for doc_id, text in documents:
        lines = (text or "").split("\n")
        retained_lines = [
            x
            for x in lines
            if len(doc_ids_by_line[normalize(x)]) < 3
            or doc_id in (None, max(doc_ids_by_line[normalize(x)]))
        ]
        rows.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return rows


def collect_results(deduplicated_df) -> Counter:
    return corpus.count_rows(deduplicated_df, "doc_id", "n_lines", "n_dropped", "text")


def test_report_matches_brute_force(spark, corpus_dir):
    expected = [
        (*id_and_counts, hashlib.sha256(text.encode()).hexdigest())
        for *id_and_counts, text in reference_remove_shared_lines(
            corpus.read_documents(corpus_dir)
        )
    ]
    report_df = shared_lines(spark, corpus_dir)
    corpus.assert_native_plan(report_df)
    assert corpus.count_rows(report_df) == Counter(expected)


@pytest.mark.parametrize("batches", [1, 7])
def test_thresholds_apply_regardless_of_batch_count(spark, as_if_skewed, batches):
    def make_lines(doc_id: int) -> list[str]:
        group_lines = [f"a line of group {doc_id % n} out of {n}" for n in (1, 10, 15)]
        return [
            *group_lines,
            "é" * 19,
            "\U0001f600" * 20,
            "É" * 20 if doc_id > 1 else "é" * 20,
        ]

    documents = [(doc_id, "\n".join(make_lines(doc_id) * 2)) for doc_id in range(30)]
    deduplicated_df = deduplicate_lines(
        corpus.create_documents_df(spark, documents), batches=batches
    )
    assert collect_results(deduplicated_df) == Counter(
        reference_remove_shared_lines(documents)
    )


def test_handles_edge_case_ids_and_conflicting_columns(spark):
    documents = corpus.make_documents_with_edge_case_ids()
    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, documents), "n_lines"
    )
    deduplicated_df = deduplicate_lines(docs_df)
    corpus.assert_conflicting_columns_preserved(deduplicated_df)
    assert collect_results(deduplicated_df) == Counter(
        reference_remove_shared_lines(documents)
    )


def test_long_duplicate_is_split_once_with_downstream_filter(spark):
    text = "\n".join(f"line number {n} of a very long text" for n in range(60_000))
    docs_df = corpus.create_documents_df(
        spark, [(1, f"own\n{text}"), (2, text), (3, text)]
    )
    deduplicated_df = deduplicate_lines(docs_df, batches=1).where("text = 'own'")
    assert corpus.count_rows(deduplicated_df, "doc_id", "n_dropped") == {(1, 60_000): 1}


def hashes(spark, start: int, end: int, doc_id: int):
    return spark.range(start, end).selectExpr(
        "unhex(md5(string(id))) line_hash", f"{doc_id}L doc_id"
    )


def test_runs_are_compacted_by_level_and_persist_across_reopen(spark, tmp_path):
    levels = []
    for batch in range(5):
        index = LineIndex(spark, str(tmp_path), fan_out=2)
        assert index.add(hashes(spark, 0, 10 * batch + 10, batch)).count() == 10
        levels.append([run.level for run in index.runs()])
    assert levels == [[0], [1], [1, 0], [2], [2, 0]]
    assert corpus.count_rows(index.owners(), "doc_id") == {
        (batch,): 10 for batch in range(5)
    }
    compacted_run = index.runs()[0]
    assert (
        len(list((tmp_path / compacted_run.name).glob("part-*")))
        <= compacted_run.buckets
    )
    assert not spark.catalog.listTables()


def test_join_does_not_shuffle_bucketed_run(spark, tmp_path):
    run_df = LineIndex(spark, str(tmp_path)).add(hashes(spark, 0, 100, 1))
    joined_df = hashes(spark, 50, 150, 2).join(
        run_df.hint("merge"), "line_hash", "left_anti"
    )
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1


def test_incremental_load_removes_previously_indexed_lines(spark, tmp_path):
    old_line = corpus.generate_paragraph("old", 10)
    new_line = corpus.generate_paragraph("new", 10)

    def ingest(*document) -> str:
        docs_df = corpus.create_documents_df(spark, [document])
        index = LineIndex(spark, str(tmp_path))
        return (
            deduplicate_lines(docs_df, min_documents=2, batches=1, index=index)
            .first()
            .text
        )

    assert ingest(1, old_line) == old_line
    assert ingest(2, f"{old_line}\n{new_line}") == new_line
    assert ingest(2, f"{old_line}\n{new_line}") == new_line
