"""Small test corpora and shared test helpers. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.lookups import create_local_df

Document = tuple[int | None, str | None]

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that collide with the operators' internal columns, and names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "tag at cut lines dropped measures copy stream shard size draw start part turn offset trip"
    " _lane _carried_0 _carried_3 n_rows member a.b back`tick"
).split()


def generate_words(seed: object, n_words: int) -> list[str]:
    """Generate words with a long-tailed distribution: a few are common and most are rare."""
    rng = random.Random(str(seed))
    syllables = [
        "an",
        "ber",
        "co",
        "di",
        "el",
        "fu",
        "ga",
        "hin",
        "ko",
        "lé",
        "mu",
        "st",
    ]
    word_ids = (int(3000 ** rng.random()) for _ in range(n_words))
    return [
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    ]


def generate_paragraph(seed: object, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words))


def replace_words(words: Sequence[str], *positions: int) -> str:
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(words)
    )


def make_edge_case_documents() -> list[Document]:
    """Build exact and near duplicates, shared lines and passages, and tokenization edge cases."""
    article = generate_words("article", 200)
    passage = generate_paragraph("passage", 64)
    footer = generate_paragraph("foot", 9)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "\n\n",
        "one",
        "ONE",
        "two  words ",
        "İstanbul ΣΟΦΟΣ Straße no break wide\x1cfile\x85next \x00 nul \U0001f600\U0001f600",
        "it's we'll <|endoftext|> <|endoftext 12 3.4\r\n\r\n  x",
        "All Rights\nReserved. CC-BY cc by, general public license#*$%&|<>",
        " ".join(article),
        " ".join(article),
        "\t".join(article).upper(),
        replace_words(article, 100),
        replace_words(article, 20, 80, 140),
        replace_words(article, *range(0, 200, 9)),
        *(
            f"{generate_paragraph(n, n)}  {passage}\n{footer}\n{generate_paragraph(-n, 30)}"
            for n in range(1, 40, 7)
        ),
        f" {footer.upper()}\r\n{footer}\nshort\nshort",
        "again " * 400,
        "x" * 5000,
        "\n".join(generate_paragraph(f"long {n}", 150) for n in range(200)),
    ]
    documents = [(7 * i - 20, text) for i, text in enumerate(texts)]
    return [
        *documents,
        ((1 << 62) + 1, passage),
        ((1 << 62) + 2, f"{passage}\n{footer}"),
    ]


def make_documents_with_edge_case_ids() -> list[Document]:
    """Build documents with a duplicate row, an ID shared by two texts, and null IDs."""
    first = generate_paragraph("first", 80)
    second = generate_paragraph("second", 80)
    return [
        (1, first),
        (2, first),
        (2, first),
        (2, second),
        (3, first),
        (None, first),
        (None, None),
    ]


def create_documents_df(
    spark: SparkSession, documents: Iterable[Document]
) -> DataFrame:
    return create_local_df(spark, documents, "doc_id bigint, text string").coalesce(3)


def with_conflicting_columns(docs_df: DataFrame, *extra_columns: str) -> DataFrame:
    return docs_df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_columns)
        ),
    )


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    row = result_df.first()
    assert {row[name] for name in CONFLICTING_COLUMN_NAMES} == {"mine"}


def write_documents(output_dir: Path, documents: Sequence[Document]) -> str:
    sources = ["web", "web", "books", "web", None, "web", "news"]
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": sources[i % 7],
            "n_chars": text and len(text) or None,
        }
        for i, (doc_id, text) in enumerate(documents)
    ]
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA), output_dir / "documents.parquet"
    )
    return str(output_dir)


def read_documents(input_dir: str) -> list[Document]:
    table = pq.read_table(f"{input_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame's rows, optionally only the given columns, as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", plan)
