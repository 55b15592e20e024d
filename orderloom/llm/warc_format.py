"""Encode and parse WARC 1.1 records (ISO 28500), one record per gzip member."""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

# Maximum block size to read into memory. Larger blocks are reported as corrupt.
MAX_BLOCK_BYTES = 1 << 30

# Every gzip member starts with these bytes, but they can also occur inside a member.
GZIP_MAGIC = b"\x1f\x8b\x08"

_GZIP_WBITS = zlib.MAX_WBITS | 16
_HEADER_TERMINATOR = b"\r\n\r\n"
_INPUT_STEP = 1 << 14
_OUTPUT_STEP = 1 << 16
_MAX_HEADER_BYTES = 1 << 20


@dataclass(frozen=True)
class Record:
    """A record parsed from the gzip member at `offset` in an archive. Field names are lowercase."""

    offset: int
    fields: dict[str, str] = field(default_factory=dict)
    http_fields: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


class _CorruptRecordError(Exception):
    """Raised when a gzip member does not contain a valid WARC record."""


def digest(data: bytes) -> str:
    """Return the SHA-1 of `data` in the `sha1:<base32>` format used by WARC digest fields."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def gzip_member(data: bytes, level: int = zlib.Z_DEFAULT_COMPRESSION) -> bytes:
    return zlib.compress(data, level, _GZIP_WBITS)


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode an uncompressed record, adding the block digest and length and omitting None fields."""
    headers = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return b"".join(
        [
            "\r\n".join(["WARC/1.1", *lines]).encode(),
            _HEADER_TERMINATOR,
            block,
            _HEADER_TERMINATOR,
        ]
    )


def read_records(
    archive: bytes | Iterable[bytes], max_block_bytes: int = MAX_BLOCK_BYTES
) -> Iterator[Record]:
    """Yield an archive's records in order, decompressing one at a time and verifying digests.

    The archive may be split into chunks at arbitrary boundaries. Chunks are read lazily and
    discarded after use. A corrupt member yields a record with only `offset` and `error` set, and
    reading resumes at the next member.
    """
    buffer = _ArchiveBuffer([archive] if isinstance(archive, bytes) else archive)
    while buffer.peek(0, 1):
        member = _GzipMemberReader(buffer)
        try:
            if member.fill(1):
                yield _parse_record(member, buffer.offset, max_block_bytes)
        except (_CorruptRecordError, zlib.error) as exc:
            yield Record(buffer.offset, error=str(exc))
        if member.stored_bytes:
            buffer.skip(member.stored_bytes)
        else:
            buffer.skip_to_next(GZIP_MAGIC)


class _ArchiveBuffer:
    """A lookahead buffer over an archive's bytes, positioned at `offset`."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self.offset = 0
        self._pieces = filter(None, chunks)
        self._held = bytearray()

    def peek(self, start: int, size: int) -> bytearray:
        """Return `size` bytes at relative offset `start`, or fewer at EOF, without advancing."""
        while len(self._held) < start + size and (chunk := next(self._pieces, None)):
            self._held += chunk
        return self._held[start : start + size]

    def skip(self, size: int) -> None:
        """Discard `size` bytes that `peek` has already buffered."""
        del self._held[:size]
        self.offset += size

    def skip_to_next(self, marker: bytes) -> None:
        """Advance by at least one byte, to the next `marker` or to EOF."""
        self.skip(1)
        while lookahead := self.peek(0, _INPUT_STEP):
            if (index := lookahead.find(marker)) >= 0:
                self.skip(index)
                return
            self.skip(max(1, len(lookahead) - len(marker)))


class _GzipMemberReader:
    """Decompresses one gzip member into `data` on demand, setting `stored_bytes` at its end."""

    def __init__(self, source: _ArchiveBuffer) -> None:
        self.data, self.stored_bytes = bytearray(), None
        self._source, self._position = source, 0
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def fill(self, size: int) -> bool:
        """Decompress until `data` has at least `size` bytes; return whether it reached that size."""
        while len(self.data) < size and self.stored_bytes is None:
            chunk = self._inflater.unconsumed_tail
            if not chunk:
                chunk = self._source.peek(self._position, _INPUT_STEP)
                self._position += len(chunk)
            decompressed = self._inflater.decompress(chunk, _OUTPUT_STEP)
            self.data += decompressed
            if self._inflater.eof:
                self.stored_bytes = self._position - len(self._inflater.unused_data)
            elif not chunk and not decompressed:
                raise _CorruptRecordError("the archive ends inside a member")
        return len(self.data) >= size


def _parse_record(
    member: _GzipMemberReader, offset: int, max_block_bytes: int
) -> Record:
    while (header_end := member.data.find(_HEADER_TERMINATOR)) < 0:
        if len(member.data) > _MAX_HEADER_BYTES or not member.fill(
            len(member.data) + 1
        ):
            raise _CorruptRecordError("the header does not end")
    if not member.data.startswith(b"WARC/"):
        raise _CorruptRecordError("no WARC version line")
    fields = _parse_header_fields(member.data[:header_end])
    length = fields.get("content-length", "")
    if not length.isdecimal() or len(length) > 18 or int(length) > max_block_bytes:
        raise _CorruptRecordError("Content-Length is missing or too large")

    start = header_end + len(_HEADER_TERMINATOR)
    end = start + int(length)
    if (
        member.fill(end + len(_HEADER_TERMINATOR) + 1)
        or member.data[end:] != _HEADER_TERMINATOR
    ):
        raise _CorruptRecordError(
            "Content-Length does not lead to the end of the member"
        )
    block = payload = bytes(member.data[start:end])
    http_header = b""
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(_HEADER_TERMINATOR)

    _verify_digest(fields, "warc-block-digest", block)
    # Truncated, segmented and revisit records lack the full payload needed to verify its digest.
    partial_fields = {"warc-truncated", "warc-segment-number"} & fields.keys()
    if not partial_fields and fields.get("warc-type") != "revisit":
        _verify_digest(fields, "warc-payload-digest", payload)
    return Record(offset, fields, _parse_header_fields(http_header), payload)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, unfolding continuation lines."""
    text = header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    pairs = (line.partition(":") for line in text.split("\r\n")[1:])
    return {name.strip().lower(): value.strip(" \t") for name, _, value in pairs}


def _verify_digest(fields: Mapping[str, str], name: str, data: bytes) -> None:
    if name not in fields:
        return
    algorithm, _, expected = fields[name].partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        raise _CorruptRecordError(f"{name} uses an unknown algorithm")
    actual = hashlib.new(algorithm, data).digest()
    encodings = (base64.b32encode(actual).decode().rstrip("="), actual.hex().upper())
    if expected.upper().rstrip("=") not in encodings:
        raise _CorruptRecordError(f"{name} does not match")
