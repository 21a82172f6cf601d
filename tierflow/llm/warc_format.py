"""Encode and decode ``.warc.zst`` files: a dictionary frame, then one Zstandard frame per record.

Records follow WARC 1.1 (ISO 28500) and frames follow RFC 8878.
"""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for a Zstandard frame, the sixteen skippable frame types, and the skippable frame
# that holds an archive's dictionary.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

SUPPORTED_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
# Headers required on every record, followed by the additional ones required per record type.
REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
REQUIRED_HEADERS_BY_TYPE = {
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
    "conversion": ("warc-target-uri",),
    "continuation": ("warc-target-uri",),
}
BLANK_LINE = b"\r\n\r\n"
_HEADER_PATTERN = re.compile(r"([!#-'*+.^-`|~\w-]+):(.*)", re.ASCII | re.DOTALL)


class ArchiveError(ValueError):
    """Raised when archive data violates the WARC or Zstandard format."""


class Record(NamedTuple):
    """A frame's byte range in its file, with either the parsed content or an error message."""

    offset: int
    length: int | None = None
    headers: dict[str, str] | None = None
    payload: bytes | None = None
    error: str | None = None


def build_dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return (
        DICTIONARY_MAGIC.to_bytes(4, "little")
        + len(compressed).to_bytes(4, "little")
        + compressed
    )


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting headers set to None and adding the block's digest and length."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [SUPPORTED_VERSIONS[-1], lines.encode(), BLANK_LINE, block, BLANK_LINE]
    )


def read_records(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Yield every record in an archive, keeping only one in memory at a time.

    Frame boundaries are found from the block headers before decompression, so a corrupt record is
    reported and reading continues with the next. Corrupt framing or a corrupt dictionary yields a
    final error record and stops reading the file.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic := stream.read(4):
            magic_number = int.from_bytes(magic, "little")
            if magic_number in SKIPPABLE_MAGIC_RANGE:
                size = int.from_bytes(_read_exactly(stream, 4), "little")
                if size > max_record_bytes:
                    raise ArchiveError("skippable frame is too large")
                content, length = _read_exactly(stream, size), 8 + size
                if magic_number == DICTIONARY_MAGIC and offset == 0:
                    decompressor = _create_decompressor(content, max_record_bytes)
            elif magic_number == FRAME_MAGIC:
                frame = _read_frame(stream, magic, max_record_bytes)
                length = len(frame)
                try:
                    content = _decompress(decompressor, frame, max_record_bytes)
                    record = Record(offset, length, *parse_record(content))
                except (ArchiveError, zstandard.ZstdError) as error:
                    record = Record(offset, length, error=str(error))
                yield record
            else:
                raise ArchiveError("no Zstandard frame starts here")
            offset += length
    except (ArchiveError, zstandard.ZstdError) as error:
        yield Record(offset, error=f"{error}; the rest of the file is unread")


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse and validate exactly one record; return its headers (lowercase keys) and payload."""
    header_bytes, separator, body = data.partition(BLANK_LINE)
    version, *lines = re.split(rb"\r\n(?![ \t])", header_bytes)
    if version not in SUPPORTED_VERSIONS or not separator:
        raise ArchiveError("no WARC header")
    headers = {}
    for line in lines:
        if not (match := _HEADER_PATTERN.fullmatch(line.decode(errors="replace"))):
            raise ArchiveError("malformed header line")
        name = match[1].lower()
        value = re.sub(r"\r\n[ \t]+", " ", match[2]).strip(" \t")
        if name in headers and name in REQUIRED_HEADERS:
            raise ArchiveError(f"repeated {name}")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    for name in REQUIRED_HEADERS + REQUIRED_HEADERS_BY_TYPE.get(
        headers.get("warc-type"), ()
    ):
        if not headers.get(name):
            raise ArchiveError(f"missing {name}")
    try:
        datetime.fromisoformat(headers["warc-date"])
    except ValueError:
        raise ArchiveError("unreadable warc-date") from None

    block = body.removesuffix(BLANK_LINE)
    if len(block) == len(body) or not re.fullmatch(
        f"0*{len(block)}", headers["content-length"]
    ):
        raise ArchiveError("content-length does not match the frame")
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    _check_digest(headers, "warc-block-digest", block)
    is_partial = "warc-truncated" in headers or "warc-segment-number" in headers
    if headers["warc-type"] != "revisit" and not is_partial:
        _check_digest(headers, "warc-payload-digest", payload)
    return headers, payload


def _check_digest(headers: Mapping[str, str], header_name: str, content: bytes) -> None:
    """Verify a hex or Base32 digest header. Missing digests and unknown algorithms are skipped."""
    algorithm, _, expected = (
        headers.get(header_name, "").lower().replace("-", "").partition(":")
    )
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        encoded_digests = digest.hex(), base64.b32encode(
            digest
        ).decode().lower().rstrip("=")
        if expected.rstrip("=") not in encoded_digests:
            raise ArchiveError(f"{header_name} does not match")


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    if len(data := stream.read(size)) < size:
        raise ArchiveError("the file ends within a frame")
    return data


def _read_frame(stream: BinaryIO, magic: bytes, max_bytes: int) -> bytearray:
    frame = bytearray(magic + _read_exactly(stream, 1))
    frame += _read_exactly(stream, zstandard.frame_header_size(frame) - len(frame))
    has_checksum, is_last_block = frame[4] & 4, False
    while not is_last_block:
        frame += _read_exactly(stream, 3)
        block_header = int.from_bytes(frame[-3:], "little")
        is_last_block = block_header & 1
        is_rle_block = block_header >> 1 & 3 == 1
        frame += _read_exactly(stream, 1 if is_rle_block else block_header >> 3)
        if len(frame) > 2 * max_bytes:
            raise ArchiveError("frame is too large")
    frame += _read_exactly(stream, 4 if has_checksum else 0)
    return frame


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    content = bytearray()
    for chunk in decompressor.read_to_iter(frame):
        content += chunk
        if len(content) > max_bytes:
            raise ArchiveError(f"record is larger than {max_bytes} bytes")
    return bytes(content)


def _create_decompressor(
    dictionary: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    """Create a decompressor from a dictionary, which may itself be compressed."""
    if int.from_bytes(dictionary[:4], "little") == FRAME_MAGIC:
        dictionary = _decompress(zstandard.ZstdDecompressor(), dictionary, max_bytes)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
