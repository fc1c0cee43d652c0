"""Serialise and parse WARC 1.1 records (ISO 28500). Headers are deterministic: none uses the clock or random values."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class DamagedArchiveError(ValueError):
    """Raised when an archive's content does not match its headers or manifest."""


class Capture(NamedTuple):
    """A captured page. ``repeat`` is the number of earlier captures with the same sort key (``place``) and ``digest``."""

    place: int
    digest: bytes
    repeat: int
    page_id: int | None
    url: str

    @property
    def record_id(self) -> str:
        return _make_record_id(
            f"{self.place}/{self.digest.hex()}/{self.repeat}/{self.url}"
        )


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(f"{file_name}/{date}"),
        "WARC-Date": date,
    }
    headers |= {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    return _serialise_record(
        headers, b"software: cohortwatch\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    capture: Capture, payload: bytes, date: str, original: Capture | None
) -> bytes:
    """Build a response record, or a revisit record (HTTP headers without the payload) if ``original`` is given."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(capture.url),
        PAGE_ID: capture.page_id,
        "WARC-Payload-Digest": labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original is None:
        return _serialise_record(headers, http_headers + payload)
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": _escape_uri(original.url),
        "WARC-Refers-To-Date": date,
        REFERS_TO_PAGE_ID: original.page_id,
    }
    return _serialise_record(headers, http_headers)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and content block of each record in an uncompressed stream, validating length and digest."""
    while version := stream.readline():
        lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
        headers = {
            name: value
            for name, _, value in (line.decode().partition(": ") for line in lines)
        }
        block = stream.read(int(headers.get("Content-Length", 0)))
        has_valid_framing = (
            version == _VERSION and stream.read(len(_BLANK_LINE)) == _BLANK_LINE
        )
        if not has_valid_framing or headers.get("WARC-Block-Digest") != labelled_digest(
            block
        ):
            raise DamagedArchiveError(
                f"Record {headers.get('WARC-Record-ID')} does not match its headers."
            )
        yield headers, block


def parse_http_response(block: bytes) -> tuple[int, bytes]:
    """Return an HTTP response's declared Content-Length and the body bytes present in the block."""
    http_headers, _, body = block.partition(_BLANK_LINE)
    return int(re.search(rb"\r\nContent-Length: (\d+)", http_headers)[1]), body


def labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _serialise_record(headers: Mapping[str, object], block: bytes) -> bytes:
    headers = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    return b"".join([_VERSION, lines.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _escape_uri(url: str) -> str:
    """Percent-encode spaces and control characters to prevent header injection."""
    return re.sub(r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url)
