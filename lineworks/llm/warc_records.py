"""Serialize WARC records (ISO 28500) and recover the valid records from possibly corrupt files."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import BinaryIO

# Guards against decompression bombs and corrupt length fields. Spark cannot store a 2 GB value in any case.
MAX_RECORD_BYTES = 2**30

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d\d?\r\n")
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_HEADER_FIELD = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)")
_LINE_CONTINUATION = re.compile(r"\r\n[ \t]+")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_MAX_HEADER_BYTES = 2**24
_READ_BYTES = 2**13


@dataclass
class Record:
    """A valid WARC record. In a compressed file, `offset` and `length` refer to its gzip member."""

    offset: int
    length: int
    # Header fields, keyed by lowercase name.
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP header removed."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


@dataclass
class Gap:
    """A byte range that contains no valid record. `reason` describes the first validation failure."""

    offset: int
    length: int
    reason: str


class _CorruptRecordError(Exception):
    pass


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(fields: dict[str, str], block: bytes) -> bytes:
    """Serialize a record, adding the block's digest and length to the given header fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def gzip_member(record: bytes) -> bytes:
    return gzip.compress(record, compresslevel=3, mtime=0)


def recover_records(
    file: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES, inflate: bool = True
) -> Iterator[Record | Gap]:
    """Yield the valid records of a plain or gzipped file, and the gaps between them, in file order.

    A gzip member must decompress and match its checksum. A record must have a version line, well-formed and complete
    header fields, a block with the declared length and digest, and two trailing CRLFs. After a validation failure,
    reading resumes at the next member or version line that passes every check. Only one member is held in memory at
    a time.
    """
    file_size = file.seek(0, io.SEEK_END)
    offset = 0
    gap = None
    while offset < file_size:
        try:
            items, end_offset = _read_at(
                file, offset, file_size, max_record_bytes, inflate
            )
        except _CorruptRecordError as error:
            gap = gap or Gap(offset, 0, str(error))
            offset = _find_next_record_start(file, offset + 1, file_size)
            gap.length = offset - gap.offset
            continue
        if gap:
            yield gap
        yield from items
        offset, gap = end_offset, None
    if gap:
        yield gap


def _read_at(
    file: BinaryIO, offset: int, file_size: int, max_bytes: int, inflate: bool
) -> tuple[Iterator, int]:
    """Parse the gzip member or record at `offset` and return its contents and end offset."""
    file.seek(offset)
    is_gzip_member = inflate and file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    file.seek(offset)
    if is_gzip_member:
        content, end_offset = _inflate(file, max_bytes)
        items = recover_records(io.BytesIO(content), max_bytes, inflate=False)
        return (
            replace(item, offset=offset, length=end_offset - offset) for item in items
        ), end_offset
    fields = _read_header(file)
    length = int(fields["content-length"])
    if length > min(file_size - file.tell(), max_bytes):
        raise _CorruptRecordError(
            "block cut short" if length <= max_bytes else "record too large"
        )
    block = file.read(length)
    if file.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("wrong block length")
    if not _matches_digest(block, fields.get("warc-block-digest", "")):
        raise _CorruptRecordError("wrong block digest")
    return iter([Record(offset, file.tell() - offset, fields, block)]), file.tell()


def _inflate(file: BinaryIO, max_bytes: int) -> tuple[bytes, int]:
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    content = io.BytesIO()
    while not decompressor.eof:
        if not (compressed := file.read(_READ_BYTES)):
            raise _CorruptRecordError("gzip member cut short")
        try:
            content.write(decompressor.decompress(compressed))
        except zlib.error as error:
            raise _CorruptRecordError("corrupt gzip member") from error
        if content.tell() > max_bytes:
            raise _CorruptRecordError("record too large")
    return content.getvalue(), file.tell() - len(decompressor.unused_data)


def _read_header(file: BinaryIO) -> dict[str, str]:
    if not _VERSION_LINE.fullmatch(file.readline(16)):
        raise _CorruptRecordError("no version line")
    header = bytearray()
    while (line := file.readline(_MAX_HEADER_BYTES - len(header))) != b"\r\n":
        if not line.endswith(b"\r\n") or _VERSION_LINE.fullmatch(line):
            raise _CorruptRecordError("header cut short")
        header += line
    fields = {}
    for line in _LINE_CONTINUATION.sub(" ", header.decode(errors="replace")).split(
        "\r\n"
    )[:-1]:
        field = _HEADER_FIELD.fullmatch(line)
        # A required field is duplicated when a truncated header runs into the next record's header.
        if not field or (
            field[1].lower() in fields and field[1].lower() in _REQUIRED_FIELDS
        ):
            raise _CorruptRecordError("malformed header")
        fields[field[1].lower()] = field[2].strip(" \t")
    if not all(map(fields.get, _REQUIRED_FIELDS)) or not re.fullmatch(
        r"[0-9]{1,18}", fields["content-length"]
    ):
        raise _CorruptRecordError("incomplete header")
    return fields


def _matches_digest(block: bytes, labelled_digest: str) -> bool:
    """Check `block` against a Base32 or hex digest. Return True if the digest's algorithm is missing or unsupported."""
    algorithm, _, declared_digest = labelled_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, block).digest()
    return declared_digest.rstrip("=") in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )


def _find_next_record_start(file: BinaryIO, offset: int, file_size: int) -> int:
    """Return the offset of the next candidate gzip member or version line, or `file_size` if there is none."""
    for start in range(offset, file_size, _READ_BYTES):
        file.seek(start)
        if match := _RECORD_START.search(file.read(_READ_BYTES + 16)):
            return start + match.start()
    return file_size
