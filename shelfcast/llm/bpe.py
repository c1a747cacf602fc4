"""Byte-level BPE encoding and decoding as column functions."""

import codecs
import os
from collections.abc import Iterator, Sequence
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.bpe_stream import Decoder, Encoder, Vocabulary
from shelfcast.llm.runtime import configure_workers
from shelfcast.sources.folders import read_bytes

DEFAULT_FILE = "byte_bpe_50k.json"
# Number of bytes or token ids per chunk passed to the streaming encoder or decoder.
CHUNK_SIZE = 1 << 14


class BytePairCodec:
    """Encodes and decodes text using the vocabulary in a ``tokenizer.json`` file.

    ``path`` is a local file or a URI that Spark can read, and defaults to ``DEFAULT_FILE`` under
    ``$TOKENIZER_DIR``. The vocabulary is broadcast, so executors do not need access to the file.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        content = (
            read_bytes(spark, path)
            if urlsplit(path).scheme
            else Path(path).read_bytes()
        )
        vocabulary = Vocabulary(content)
        configure_workers(spark)
        self._encoder = spark.sparkContext.broadcast(Encoder(vocabulary))
        self._decoder = spark.sparkContext.broadcast(Decoder(vocabulary))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or empty text produces an empty array.

        Special tokens that appear in the text are mapped to their ids, but none are added. Invalid
        UTF-8 bytes are treated as U+FFFD.
        """

        @F.arrow_udf("array<int>")
        def encode_udf(texts: pa.Array) -> pa.Array:
            return _encode(self._encoder.value, texts)

        return encode_udf(text)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to text, keeping special tokens and skipping null or unknown ids."""

        @F.arrow_udf("string")
        def decode_udf(ids: pa.Array) -> pa.Array:
            return _decode(self._decoder.value, ids)

        return decode_udf(token_ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of ``token_ids`` and their ``decoded`` text, using a single UDF call."""

        @F.arrow_udf("token_ids array<int>, decoded string")
        def round_trip_udf(texts: pa.Array) -> pa.Array:
            ids = _encode(self._encoder.value, texts)
            decoded = _decode(self._decoder.value, ids)
            return pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

        return round_trip_udf(text)


def _iter_chunks(sequence: Sequence) -> Iterator[Sequence]:
    return (
        sequence[start : start + CHUNK_SIZE]
        for start in range(0, len(sequence), CHUNK_SIZE)
    )


def _encode(encoder: Encoder, texts: pa.Array) -> pa.ListArray:
    packed_ids, offsets = bytearray(), [0]
    for text in texts.fill_null(""):
        chunks = codecs.iterdecode(
            _iter_chunks(memoryview(text.as_buffer())), "utf-8", "replace"
        )
        for ids in encoder.encode(chunks):
            packed_ids += ids
        offsets.append(len(packed_ids) // 4)
    return pa.ListArray.from_arrays(offsets, np.frombuffer(packed_ids, np.int32))


def _decode(decoder: Decoder, token_ids: pa.ListArray) -> pa.Array:
    flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
    ends = np.cumsum(token_ids.value_lengths().fill_null(0).to_numpy())
    texts = (
        "".join(decoder.decode(_iter_chunks(ids)))
        for ids in np.split(flat_ids, ends[:-1])
    )
    return pa.array(texts, pa.string(), size=len(token_ids))
