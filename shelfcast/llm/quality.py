"""Text quality rules based on word statistics and compression ratio bands.

Text that compresses far better than prose is repetitive, and text that compresses far worse is
encoded or random data. Short texts compress worse than long ones, so the band depends on length.
Fixed-size chunks are also checked, because the two extremes can average out over a document.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.columns import PassthroughColumns
from shelfcast.llm.runtime import configure_workers
from shelfcast.llm.words import (
    TokenizedTexts,
    interval_mask,
    segment_sums,
    splitmix64,
    slice_by_bytes,
)

# (text length in bytes, min ratio, max ratio), where the ratio is compressed to uncompressed size
# at zstandard level 3. From 128 bytes up, the max lies between ASCII prose and base64, which never
# drops below 0.75. Shorter prose often does not compress at all.
PROSE_COMPRESSION_BANDS = (
    (64, 0.45, 1.30),
    (128, 0.40, 1.02),
    (256, 0.35, 0.90),
    (512, 0.30, 0.80),
    (1024, 0.25, 0.75),
    (2048, 0.22, 0.74),
    (4096, 0.20, 0.70),
    (16384, 0.16, 0.66),
    (65536, 0.13, 0.62),
)
# (text length in bytes, amount added to the max ratio at two or more bytes per character). Scripts
# with large alphabets need longer texts before they compress.
MULTI_BYTE_ALLOWANCES = (
    (128, 0.16),
    (256, 0.16),
    (512, 0.155),
    (1024, 0.10),
    (2048, 0.0),
)
SYMBOLS = b"#*$%&|<>"

_METRIC_TYPES = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "base_failed": "boolean",
    "kept": "boolean",
    "reason": "string",
    "compression_ratio": "double",
    "odd_chunk_share": "double",
}


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Ratios are interpolated on a log scale between the lengths in ``bands``."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    bands: tuple[tuple[int, float, float], ...] = PROSE_COMPRESSION_BANDS
    chunk_bytes: int = 2048
    max_odd_chunk_share: float = 0.3
    level: int = 3
    multi_byte_allowances: tuple[tuple[int, float], ...] = MULTI_BYTE_ALLOWANCES

    def band(
        self, n_bytes: np.ndarray | int, bytes_per_char: np.ndarray | float = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the min and max accepted ratio. Any ratio passes below the first band's length."""
        band_lengths, min_ratios, max_ratios = zip(*self.bands)
        log_bytes = np.log(np.maximum(n_bytes, 1))
        log_band_lengths = np.log(band_lengths)
        allowance_lengths, allowances = zip(*self.multi_byte_allowances)
        allowance = np.interp(
            log_bytes, np.log(allowance_lengths), allowances
        ) * np.clip(bytes_per_char - 1, 0, 1)
        return (
            np.interp(log_bytes, log_band_lengths, min_ratios, left=0),
            np.interp(log_bytes, log_band_lengths, max_ratios, left=np.inf) + allowance,
        )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, a ``kept`` flag and, for rejected texts, the ``reason``.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line, and ``n_repeat_words`` counts words in windows that occur more than once.
    ``base_failed`` is true if the word-based rules alone reject the text. A null or empty text has
    zero counts, a null ratio and too few words. Only ``text`` is read, and no shuffle is needed.
    """
    configure_workers(docs.sparkSession)

    @F.arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _METRIC_TYPES.items())
    )
    def compute_metrics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_metrics(texts[chunk], rules) for chunk in slice_by_bytes(texts)]
        )

    passthrough = PassthroughColumns(docs, "text")
    with_metrics = passthrough.rows.withColumn("measures", compute_metrics("text"))
    return passthrough.restore(
        with_metrics, **{name: F.col("measures")[name] for name in _METRIC_TYPES}
    )


def _compute_metrics(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    words = TokenizedTexts(texts)
    contents = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    n_repeat_words = _count_repeated_words(words, rules.repeat_window)
    ratios, outlier_shares = _compute_compression_metrics(contents, rules)
    starts_code_point = (words.data & 0xC0) != 0x80
    n_bytes = np.diff(words.offsets)
    n_chars = segment_sums(starts_code_point, words.offsets)
    min_ratios, max_ratios = rules.band(n_bytes, n_bytes / np.maximum(n_chars, 1))
    violations = {
        "too_few_words": words.counts < rules.min_words,
        "repeated_words": 100 * n_repeat_words
        > rules.max_repeat_percent * words.counts,
        "repetitive": ratios < min_ratios,
        "incompressible": ratios > max_ratios,
        "odd_chunks": outlier_shares > rules.max_odd_chunk_share,
    }
    reasons = np.select(list(violations.values()), list(violations), "")
    passed = reasons == ""
    columns = [
        words.counts,
        segment_sums(words.in_word & starts_code_point, words.offsets),
        [len(content) - len(content.translate(None, SYMBOLS)) for content in contents],
        [_count_duplicate_lines(content) for content in contents],
        n_repeat_words,
        violations["too_few_words"] | violations["repeated_words"],
        passed,
        pa.array(reasons, mask=passed),
        pa.array(ratios, mask=np.isnan(ratios)),
        outlier_shares,
    ]
    return pa.StructArray.from_arrays(columns, list(_METRIC_TYPES))


def _count_duplicate_lines(content: bytes) -> int:
    lines = [line for line in content.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts, window_size: int) -> np.ndarray:
    window_starts = np.flatnonzero(words.starts_window(window_size))
    salts = splitmix64(np.arange(len(words.counts)))
    keys = (
        words.run_hashes(window_starts, window_size)
        ^ salts[words.owners[window_starts]]
    )
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = window_starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    return segment_sums(
        interval_mask(repeat_starts, repeat_starts + window_size, len(words)),
        words.bounds,
    )


def _compute_compression_metrics(
    contents: list[bytes], rules: QualityRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's compression ratio and the fraction of its chunks outside their band.

    The last chunk is aligned to the end of the text and may overlap the previous one, so that all
    chunks have the same length.
    """
    compressor = zstandard.ZstdCompressor(level=rules.level, write_content_size=False)
    chunk_size = rules.chunk_bytes
    min_ratio, max_ratio = map(float, rules.band(chunk_size))

    def compression_ratio(content: bytes) -> float:
        return len(compressor.compress(content)) / len(content) if content else np.nan

    def outlier_share(content: bytes) -> float:
        if len(content) <= chunk_size:
            return 0.0
        starts = [
            *range(0, len(content) - chunk_size, chunk_size),
            len(content) - chunk_size,
        ]
        n_outliers = sum(
            not min_ratio
            <= compression_ratio(content[start : start + chunk_size])
            <= max_ratio
            for start in starts
        )
        return n_outliers / len(starts)

    return np.array([*map(compression_ratio, contents)]), np.array(
        [*map(outlier_share, contents)]
    )
