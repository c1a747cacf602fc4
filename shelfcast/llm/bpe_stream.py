"""Streaming byte-level BPE encoder and decoder that use constant memory for any text length.

Appending text can change only a bounded suffix of a tokenization (Berglund and van der Merwe,
2023). The encoder buffers that suffix and emits everything before it.
"""

import codecs
import heapq
import json
import re
import sys
import unicodedata
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from tokenizers.pre_tokenizers import ByteLevel

from shelfcast.llm.words import to_flat_bytes

# Pattern the byte-level pre-tokenizer uses to split text into pieces. Merges never span pieces.
_PRETOKENIZE_PATTERN = (
    r"'(?:[stmd]|re|ve|ll)| ?{L}+| ?{N}+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"
)
# A piece boundary is final once this many characters follow it.
_PIECE_LOOKAHEAD = 2

MAX_CACHED_PIECES = 1 << 19
MAX_CACHED_PIECE_CHARS = 32


class Vocabulary:
    """The tokens and merges of a ``tokenizer.json`` file, and the lookahead they require."""

    def __init__(self, content: bytes) -> None:
        config = json.loads(content)
        _validate_byte_level_bpe(config)
        token_to_id = config["model"]["vocab"]
        merges = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in config["model"]["merges"]
        ]
        alphabet = _build_byte_alphabet()
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.byte_ids = [token_to_id[char] for char in alphabet]
        self.ranks = {
            (token_to_id[left], token_to_id[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self.merged_ids = [token_to_id[left + right] for left, right in merges]
        self.lookahead = compute_required_lookahead(merges)
        id_to_token = {
            idx: token for token, idx in (token_to_id | self.special_ids).items()
        }
        self.token_bytes = [
            (
                token.encode()
                if token in self.special_ids
                else bytes(map(char_to_byte.get, token))
            )
            for token in (
                id_to_token.get(idx, "") for idx in range(max(id_to_token) + 1)
            )
        ]

    def merge(self, piece: bytes) -> list[int]:
        """Tokenize one piece by applying merges in rank order, breaking ties left to right."""
        ranks = self.ranks
        # The trailing -1 is a sentinel that never merges. Index -1 wraps to it, covering both ends.
        ids = [*map(self.byte_ids.__getitem__, piece), -1]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids)))
        heap = [
            (ranks[pair], pos)
            for pos, pair in enumerate(zip(ids, ids[1:]))
            if pair in ranks
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if ranks.get((ids[pos], ids[right_pos])) != rank:
                continue
            ids[pos], ids[right_pos] = self.merged_ids[rank], -1
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for left, right in (prev_pos[pos], pos), (pos, next_pos[pos]):
                if (rank := ranks.get((ids[left], ids[right]))) is not None:
                    heapq.heappush(heap, (rank, left))
        return [token_id for token_id in ids if token_id >= 0]


def compute_required_lookahead(merges: Sequence[tuple[str, str]]) -> int:
    """Return the number of bytes that must follow a token before further input cannot change it.

    Consider applying the merges in order to both a text and any extension of it. The tokenizations
    agree up to a boundary, initially the end of the text. A merge moves the boundary left only if
    it joins the tokens on either side of it. ``max_distance`` tracks how far from the end of the
    text a token can start while it is immediately to the right of the boundary.
    """
    max_distance: dict[str, int] = defaultdict(int)
    for left, right in merges:
        if left + right in max_distance:
            raise ValueError(
                f"{left + right!r} is merged twice, or after a merge that uses it"
            )
        max_distance[left] = max_distance[left + right] = max(
            max_distance[left], len(left) + max_distance[right]
        )
    return max(max_distance.values(), default=0)


class PreTokenizer:
    """Splits text into pieces (pre-tokens).

    The ``tokenizers`` library treats letters and digits added to Unicode after it was built as
    symbols. Text that may contain them falls back to a slower pattern that matches this behaviour.
    """

    def __init__(self) -> None:
        unsupported = _find_unsupported_codepoints()
        runs = np.split(unsupported, np.flatnonzero(np.diff(unsupported) > 1) + 1)
        ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs if len(run))
        char_classes = {
            category: rf"[\p{{{category}}}--[\s{ranges}]]" for category in "LN"
        }
        self._careful = regex.compile(
            _PRETOKENIZE_PATTERN.format(**char_classes), regex.VERSION1
        )
        self._usual = regex.compile(_PRETOKENIZE_PATTERN.format(L=r"\p{L}", N=r"\p{N}"))
        bmp_chars = "".join(
            chr(codepoint) for codepoint in unsupported if codepoint <= 0xFFFF
        )
        self._suspect = re.compile(f"[{bmp_chars}\U00010000-\U0010ffff]")

    def pieces(self, text: str) -> list[str]:
        needs_fallback = not text.isascii() and self._suspect.search(text)
        return (self._careful if needs_fallback else self._usual).findall(text)


class Encoder:
    """Encodes text chunks as token ids, packed as unsigned 32-bit integers.

    Between chunks it buffers a possible special-token prefix, trailing characters whose split may
    still change, and at most twice the lookahead in bytes of a long piece.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        )
        self._special_lookahead = max(map(len, special_tokens), default=1) - 1
        self._splitter = PreTokenizer()
        self._known = _PieceCache(vocabulary)

    def encode(self, chunks: Iterable[str]) -> Iterator[bytes]:
        """Yield the token ids of the concatenated chunks as soon as they are stable."""
        long_encoder = _LongPieceEncoder(self.vocabulary)
        pending = ""
        for text, terminator in self._between_specials(chunks):
            pieces = self._splitter.pieces(pending + text)
            pending = ""
            partial_piece = ""
            while terminator is None and pieces and len(pending) < _PIECE_LOOKAHEAD:
                partial_piece = pieces.pop()
                pending = partial_piece + pending
            if pieces and long_encoder.held:
                yield long_encoder.finish(pieces.pop(0))
            yield b"".join(map(self._known.__getitem__, pieces))
            if len(partial_piece) > MAX_CACHED_PIECE_CHARS:
                # Keep its last characters pending so that the next split's first piece continues it.
                stable_len = len(partial_piece) - _PIECE_LOOKAHEAD
                yield long_encoder.extend(pending[:stable_len])
                pending = pending[stable_len:]
            if terminator:
                yield terminator

    def _between_specials(
        self, chunks: Iterable[str]
    ) -> Iterator[tuple[str, bytes | None]]:
        """Split the input on special tokens, yielding ``(text, terminator)`` pairs.

        The terminator is the packed id of the special token that ends the segment, empty bytes at
        the end of the input, or None if the segment continues.
        """
        buffer = ""
        for chunk in chunks:
            if (plain_len := len(buffer) - self._special_lookahead) > 0:
                yield buffer[:plain_len], None
                buffer = buffer[plain_len:]
            *parts, buffer = self._specials.split(buffer + chunk)
            for text, special_token in zip(parts[::2], parts[1::2]):
                yield text, _pack_ids([self.vocabulary.special_ids[special_token]])
        yield buffer, b""


class _LongPieceEncoder:
    """Encodes a piece of any length using a sliding window of twice the lookahead."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self.held = b""

    def extend(self, text: str) -> bytes:
        """Append text to the piece and return the token ids that have become stable."""
        vocabulary = self._vocabulary
        data = text.encode()
        stable_ids = []
        step = vocabulary.lookahead + 1
        for start in range(0, len(data), step):
            self.held += data[start : start + step]
            if len(self.held) < 2 * vocabulary.lookahead:
                continue
            remaining = len(self.held)
            for token_id in vocabulary.merge(self.held):
                size = len(vocabulary.token_bytes[token_id])
                if remaining - size < vocabulary.lookahead:
                    break
                stable_ids.append(token_id)
                remaining -= size
            self.held = self.held[len(self.held) - remaining :]
        return _pack_ids(stable_ids)

    def finish(self, text: str) -> bytes:
        """Append the rest of the piece, flush the buffer and return the remaining token ids."""
        packed_ids = self.extend(text) + _pack_ids(self._vocabulary.merge(self.held))
        self.held = b""
        return packed_ids


class _PieceCache(dict):
    """Maps complete pieces to token ids. Caches only short pieces, and is cleared when full."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        if len(piece) > MAX_CACHED_PIECE_CHARS:
            return _LongPieceEncoder(self._vocabulary).finish(piece)
        if len(self) >= MAX_CACHED_PIECES:
            self.clear()
        self[piece] = ids = _pack_ids(self._vocabulary.merge(piece.encode()))
        return ids


class Decoder:
    """Decodes chunks of token ids into text."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._token_bytes = pa.array(vocabulary.token_bytes, pa.large_binary())

    def decode(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield text chunk by chunk, skipping unknown ids and replacing invalid bytes with U+FFFD.

        A token may end in the middle of a character. The incremental UTF-8 decoder buffers those
        bytes (at most three) until the next chunk completes or invalidates the sequence.
        """
        utf8_decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in chunks:
            valid_ids = ids[(ids >= 0) & (ids < len(self._token_bytes))]
            data, _ = to_flat_bytes(self._token_bytes.take(valid_ids))
            yield utf8_decoder.decode(data.tobytes())
        yield utf8_decoder.decode(b"", final=True)


def _find_unsupported_codepoints() -> list[int]:
    """Find recently added Unicode letters and digits that ``tokenizers`` treats as symbols."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    candidates = (char for char in alphanumerics if unicodedata.category(char) == "Cn")
    return [
        ord(char)
        for char in candidates
        if len(pre_tokenizer.pre_tokenize_str(f"!{char}")) == 1
    ]


def _pack_ids(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def _build_byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if printable, else the next one from U+0100 onwards."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    contents = [token["content"] for token in added_tokens]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = {
        "a model other than BPE": model["type"] != "BPE",
        "a normalizer": config["normalizer"],
        "another pre-tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True),
        "added tokens that depend on their context": any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        ),
        "added tokens within one another": any(
            a != b and a in b for a in contents for b in contents
        ),
    } | {option: model.get(option) for option in model_options}
    if found := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(
            f"only plain byte-level BPE is supported; found {', '.join(found)}"
        )
