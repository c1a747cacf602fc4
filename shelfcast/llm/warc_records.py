"""Serialize individual WARC records (ISO 28500) and parse them at a given offset."""

import base64
import hashlib
import re
import uuid
import zlib
from io import BytesIO
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
# Extension header fields that preserve the ids from the page table.
PAGE_ID = "WARC-Page-ID"
ORIGINAL_PAGE_ID = "WARC-Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VERSIONS = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_BLANK_LINE = b"\r\n\r\n"
_HEADER_FIELD_PATTERN = re.compile(rb"([!-9;-~]+):(.*)\r\n")
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
# Avoids repeatedly parsing a payload that is full of header-like lines.
_MAX_HEADER_LINES = 1024
_GZIP_WBITS = 31
_INFLATE_BYTES = 4096


class WarcRecord(NamedTuple):
    """A record's header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    def split_block(self) -> tuple[str | None, bytes]:
        """Split the content block into its HTTP header (None if absent) and payload."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return None, self.block
        header, _, payload = self.block.partition(_BLANK_LINE)
        return header.decode(errors="replace"), payload


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
    date: str,
) -> bytes:
    """Build a response record, or a revisit record (HTTP header only) if ``original`` is set."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original is None:
        block += payload
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": _record_id(page_id, digest),
        }
    else:
        fields = {
            "WARC-Type": "revisit",
            "WARC-Record-ID": _record_id(page_id, digest, url),
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            ORIGINAL_PAGE_ID: original,
        }
    fields |= {
        "WARC-Date": date,
        "WARC-Target-URI": url
        and _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url),
        PAGE_ID: page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([_VERSIONS[-1], header.encode(), b"\r\n", block, _BLANK_LINE])


def gzip_member(record: bytes) -> bytes:
    return zlib.compress(record, level=4, wbits=_GZIP_WBITS)


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


class WarcReader:
    """Reader for a file of uncompressed records, or of gzip members containing whole records."""

    def __init__(self, file: BinaryIO, length: int) -> None:
        self._file, self._length = file, length
        self._is_gzip = file.read(len(GZIP_MAGIC)) == GZIP_MAGIC

    def magic_offsets(self, start: int, end: int) -> list[int]:
        """Return the offsets in a byte range at which a record's magic bytes occur."""
        magic = GZIP_MAGIC if self._is_gzip else PLAIN_MAGIC
        self._file.seek(start)
        content = self._file.read(end - start + len(magic) - 1)
        return [
            start + match.start() for match in re.finditer(re.escape(magic), content)
        ]

    def successor(self, offset: int) -> int | None:
        """Return the end offset of the record at ``offset``, or None if it is not well-formed."""
        if self._is_gzip:
            return self._inflate(offset)[1]
        return self._header(offset)[1]

    def read(self, offset: int) -> tuple[list[WarcRecord], int]:
        """Read the records at a validated offset and return them with the next offset."""
        if not self._is_gzip:
            fields, end = self._header(offset)
            if end is None:
                raise ValueError("a gzip member does not hold whole WARC records")
            size = int(fields["content-length"])
            self._file.seek(end - len(_BLANK_LINE) - size)
            return [WarcRecord(fields, self._file.read(size))], end
        content, end = self._inflate(offset)
        member_reader = WarcReader(BytesIO(content), len(content))
        records = []
        position = 0
        while position < len(content):
            parsed, position = member_reader.read(position)
            records += parsed
        return records, end

    def _header(self, offset: int) -> tuple[dict[str, str], int | None]:
        self._file.seek(offset)
        fields = (
            self._fields() if self._file.read(len(_VERSIONS[0])) in _VERSIONS else {}
        )
        if not re.fullmatch("[0-9]{1,18}", size := fields.get("content-length", "")):
            return {}, None
        self._file.seek(min(self._file.tell() + int(size), self._length))
        is_terminated = self._file.read(len(_BLANK_LINE)) == _BLANK_LINE
        return fields, self._file.tell() if is_terminated else None

    def _fields(self) -> dict[str, str]:
        """Parse header fields up to the next blank line. Return ``{}`` if a line is malformed."""
        fields, name = {}, None
        for _ in range(_MAX_HEADER_LINES):
            line = self._file.readline()
            if match := _HEADER_FIELD_PATTERN.fullmatch(line):
                name = match[1].decode().lower()
                fields[name] = match[2].strip().decode(errors="replace")
            elif name and line.startswith((b" ", b"\t")):
                fields[name] += " " + line.strip().decode(errors="replace")
            else:
                return fields if line == b"\r\n" else {}
        return {}

    def _inflate(self, offset: int) -> tuple[bytes, int | None]:
        self._file.seek(offset)
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        while not decompressor.eof:
            compressed = self._file.read(_INFLATE_BYTES)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return b"", None
            if not compressed or not PLAIN_MAGIC.startswith(
                content[: len(PLAIN_MAGIC)]
            ):
                return b"", None
        return bytes(content), self._file.tell() - len(decompressor.unused_data)
