"""Read ARC (versions 1 and 2) records, and read and serialize records of its successor, WARC 1.1."""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from wardlens.llm.storage import open_file

# Record header line by ARC version. Version 2 adds result code, checksum, location, offset and filename.
# Crawlers wrote URLs and content types verbatim, so both may contain spaces, and the type may be empty.
_ARC_HEADER_PATTERNS = {
    b"1": re.compile(
        rb"(?P<url>.+) (?P<ip>\S+) (?P<date>\d{12,17}) (?P<type>.*) (?P<length>\d+)\r?\n"
    ),
    b"2": re.compile(
        rb"(?P<url>.+) (?P<ip>\S+) (?P<date>\d{12,17}) (?P<type>.*)(?: \S+){5} (?P<length>\d+)\r?\n"
    ),
}
_LENGTH_PATTERN = re.compile(rb"\d{1,20}")
_HTTP_HEADER_PATTERN = re.compile(rb"HTTP/.*?(?:\r?\n\r?\n|\Z)", re.DOTALL)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_BYTES = 2**24
# Parts of WARC field names that stay uppercase.
_ACRONYMS = frozenset({"WARC", "ID", "IP", "URI"})


class CorruptArchiveError(ValueError):
    """Raised when part of an archive can't be read."""


class Record(NamedTuple):
    """A WARC record: header `fields` and a content block split into HTTP headers (if any) and payload."""

    fields: Mapping[str, str]
    http_headers: bytes
    payload: bytes

    @classmethod
    def of_block(cls, fields: Mapping[str, str], block: bytes) -> "Record":
        header_match = _HTTP_HEADER_PATTERN.match(block)
        return (
            cls(fields, header_match[0], block[header_match.end() :])
            if header_match
            else cls(fields, b"", block)
        )

    def as_revisit_of(self, record_id: str, uri: str, date: str) -> "Record":
        """Return a revisit record that omits the payload and refers to the record containing it."""
        reference_fields = {
            "WARC-Refers-To": record_id,
            "WARC-Refers-To-Target-URI": uri,
            "WARC-Refers-To-Date": date,
        }
        fields = {
            **self.fields,
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            **reference_fields,
        }
        return Record(fields, self.http_headers, b"")

    def to_bytes(self) -> bytes:
        block = self.http_headers + self.payload
        fields = {
            **self.fields,
            "WARC-Block-Digest": digest(block),
            "Content-Length": len(block),
        }
        header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def read_arc_records(path: str) -> Iterator[Record]:
    """Yield each record of a plain or gzipped ARC file as a WARC record, with an id derived from its path and index.

    The file description becomes a warcinfo record, HTTP messages become responses, and anything else a resource.
    A record with a malformed header line is skipped using its declared length, so later records aren't lost.
    `CorruptArchiveError` is raised only after all readable records have been yielded.
    """
    header_pattern = None
    skipped_count = 0
    errors = []
    try:
        for index, (line, block) in enumerate(_iter_arc_entries(path)):
            if is_filedesc := line.startswith(b"filedesc:"):
                header_pattern = _ARC_HEADER_PATTERNS.get(block.partition(b" ")[0])
            try:
                if not (header := header_pattern and header_pattern.fullmatch(line)):
                    raise CorruptArchiveError(
                        "its header line doesn't fit a known ARC version"
                    )
                yield _build_warc_record(
                    header,
                    block,
                    uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{index}"),
                    is_filedesc,
                )
            except CorruptArchiveError as error:
                skipped_count += 1
                errors = errors or [f"record {index}: {error}"]
    except CorruptArchiveError as error:
        errors.append(str(error))
    if errors:
        raise CorruptArchiveError(
            "; ".join(errors) + (f" ({skipped_count} skipped)" if skipped_count else "")
        )


def warc_records(path: str) -> Iterator[Record]:
    """Yield the records of a plain or gzipped WARC file, verifying blocks against their SHA-1 digests.

    Field names are case-insensitive and normalized to their standard casing. Values may span multiple lines.
    """
    with _open_archive(path) as stream:
        for index, line in enumerate(_iter_non_blank_lines(stream)):
            fields = _read_warc_fields(stream) if line.startswith(b"WARC/") else {}
            if not _LENGTH_PATTERN.fullmatch(fields.get("Content-Length", "").encode()):
                raise CorruptArchiveError(f"record {index} has no WARC header")
            block = _read_exactly(stream, int(fields["Content-Length"]))
            expected_digest = fields.get("WARC-Block-Digest", "")
            if re.fullmatch(
                "sha1:[A-Z2-7]{32}", expected_digest
            ) and expected_digest != digest(block):
                raise CorruptArchiveError(f"record {index} doesn't match its digest")
            yield Record.of_block(fields, block)


def _iter_arc_entries(path: str) -> Iterator[tuple[bytes, bytes]]:
    """Yield (header line, block) pairs. In every ARC version, the header line ends with the block length."""
    with _open_archive(path) as stream:
        for index, line in enumerate(_iter_non_blank_lines(stream)):
            length = line.rpartition(b" ")[2].strip()
            if not (
                _LENGTH_PATTERN.fullmatch(length)
                and (index or line.startswith(b"filedesc:"))
            ):
                raise CorruptArchiveError(f"record {index} has no ARC header line")
            yield line, _read_exactly(stream, int(length))


def _read_warc_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, None
    while line := stream.readline(_READ_BYTES).rstrip().decode(errors="replace"):
        if name and line[0] in " \t":
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            raw_name, _, value = line.partition(":")
            name = "-".join(
                part if part in _ACRONYMS else part.capitalize()
                for part in raw_name.upper().split("-")
            )
            fields[name] = value.strip()
    return fields


def _build_warc_record(
    header: re.Match, block: bytes, record_id: uuid.UUID, is_filedesc: bool
) -> Record:
    _, http_headers, payload = Record.of_block({}, block)
    digits = header["date"].decode().ljust(14, "0")
    try:
        date = datetime(
            int(digits[:4]), *(int(digits[i : i + 2]) for i in range(4, 14, 2))
        )
    except ValueError:
        raise CorruptArchiveError(f"{digits} is no date") from None
    declared_type = (
        header["type"].strip().decode("latin-1") or "application/octet-stream"
    )
    fields = {
        "WARC-Type": (
            "warcinfo" if is_filedesc else "response" if http_headers else "resource"
        ),
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": f"{date.isoformat()}Z",
        "Content-Type": (
            "application/http; msgtype=response" if http_headers else declared_type
        ),
    }
    if not is_filedesc:
        fields["WARC-Target-URI"] = quote(header["url"], safe="%/:?#[]@!$&'()*+,;=")
        fields["WARC-Payload-Digest"] = digest(payload)
        if header["ip"] not in (b"-", b"0.0.0.0"):
            fields["WARC-IP-Address"] = header["ip"].decode("latin-1")
    return Record(fields, http_headers, payload)


@contextmanager
def _open_archive(path: str) -> Iterator[BinaryIO]:
    with io.BufferedReader(open_file(path), 2**20) as stream:
        try:
            yield (
                gzip.GzipFile(fileobj=stream)
                if stream.peek(2).startswith(b"\x1f\x8b")
                else stream
            )
        except (EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise CorruptArchiveError(f"broken compression: {error}") from error


def _iter_non_blank_lines(stream: BinaryIO) -> Iterator[bytes]:
    return filter(bytes.strip, iter(lambda: stream.readline(_READ_BYTES), b""))


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read `length` bytes in chunks, since a corrupt length could otherwise trigger an arbitrarily large allocation."""
    chunks = []
    while length:
        chunks.append(stream.read(min(length, _READ_BYTES)))
        if not chunks[-1]:
            raise CorruptArchiveError(f"the last record lacks {length} bytes")
        length -= len(chunks[-1])
    return b"".join(chunks)
