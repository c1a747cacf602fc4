import base64
import gzip
import hashlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from shelfcast.llm.queries import archived_pages
from shelfcast.llm.warc import read_warc, write_warc
from shelfcast.operators.lookups import create_local_df
from tests.llm import corpus
from tests.support import get_test_data_dir

PAGES_DDL = "page_id bigint, url string, html string"


def build_warc_record(block: bytes) -> bytes:
    header = b"WARC/1.0\r\nNote: folded\r\n line\r\ncontent-length: %d\r\n\r\n"
    return header % len(block) + block + b"\r\n\r\n"


def make_edge_case_pages() -> list[tuple]:
    """Pages that are made up for the test; one url tries to add a header field."""
    payloads = [
        None,
        "",
        "é\x00\r\n\r\n",
        build_warc_record(b"quoted").decode() * 3,
        "x" * 3_000_000,
    ]
    pages = [
        (9 - n, f"http://example.com/{n}", html) for n, html in enumerate(payloads * 2)
    ]
    duplicates = [(100 + n, None, "<p>copy</p>") for n in range(12)]
    return [
        *pages,
        *duplicates,
        duplicates[0],
        duplicates[1],
        (None, "a b\r\nWARC-Type: x", "<p>copy</p>"),
        (None, "", "lone"),
    ]


def build_expected_report(pages) -> Counter:
    rows = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "") and other_id is not None
        ]
        canonical_id = min(matching_ids, default=None)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        rows.append((page_id, len(payload), digest, *type_and_reference))
    return Counter(rows)


def test_sample_pages_round_trip(spark):
    data_dir = get_test_data_dir("sf0.01")
    pages = [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    ]
    assert corpus.count_rows(
        archived_pages(spark, data_dir).drop("url")
    ) == build_expected_report(pages)


@pytest.mark.parametrize("pages", [make_edge_case_pages(), []], ids=["odd", "empty"])
def test_edge_case_pages_round_trip(spark, tmp_path, as_if_skewed, pages):
    pages_df = corpus.with_conflicting_columns(
        create_local_df(spark, pages, PAGES_DDL), "payload", "first"
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    report_df = archived_pages(spark, str(tmp_path), str(tmp_path / "100% of a crawl"))
    assert corpus.count_rows(report_df.drop("url")) == build_expected_report(pages)


@pytest.mark.parametrize("compress", [False, True])
def test_small_payloads_are_not_deduplicated_and_revisits_reference_response(
    spark, tmp_path, compress
):
    pages = [
        (n, f"http://example.com/{n}", html)
        for n, html in enumerate(["tiny", "larger"] * 2)
    ]
    write_warc(
        create_local_df(spark, pages, PAGES_DDL), str(tmp_path / "out"), 5, compress
    )
    rows = read_warc(spark, str(tmp_path / "out")).collect()
    rows.sort(key=lambda row: row.fields["warc-page-id"])
    assert [row.payload for row in rows] == [b"tiny", b"larger", b"tiny", b""]
    assert rows[3].fields["warc-refers-to"] == rows[1].fields["warc-record-id"]
    content = b"".join(file.read_bytes() for file in (tmp_path / "out").glob("part-*"))
    assert (gzip.decompress(content) if compress else content).count(
        b"WARC/1.1\r\n"
    ) == 4


@pytest.mark.parametrize("range_bytes", [97, 1 << 20])
@pytest.mark.parametrize("compress", [False, True])
def test_archives_embedded_in_payloads_are_not_parsed_as_records(
    spark, tmp_path, compress, range_bytes
):
    def encode_record(block: bytes) -> bytes:
        return (
            gzip.compress(build_warc_record(block), compresslevel=0)
            if compress
            else build_warc_record(block)
        )

    # The last embedded record ends at exactly the same offset as its enclosing record.
    embedded_records = (
        encode_record(b"inner") * 5 + build_warc_record(b"shares its end")[:-4]
    )
    blocks = [
        embedded_records if n % 3 == 1 else b"WARC/1.1\r\n\x1f\x8b\x08" * n
        for n in range(14)
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(map(encode_record, blocks)))
    (tmp_path / "empty.warc").write_bytes(b"")
    rows = read_warc(spark, str(tmp_path), range_bytes).orderBy("offset").collect()
    assert [row.payload for row in rows] == blocks
    assert {row.fields["note"] for row in rows} == {"folded line"}


def test_corrupt_archive_raises_unless_damage_is_allowed(spark, tmp_path):
    # Deliberately corrupt the archive by truncating its second record.
    (tmp_path / "a.warc").write_bytes(
        build_warc_record(b"first")
        + build_warc_record(b"second")[:-7]
        + build_warc_record(b"third")
    )
    with pytest.raises(ValueError, match="a.warc do not reach its end"):
        read_warc(spark, str(tmp_path))
    assert corpus.count_rows(
        read_warc(spark, str(tmp_path), allow_damage=True), "offset"
    ) == {(0,): 1}
