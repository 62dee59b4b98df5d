"""Read and write WARC 1.1 records (ISO 28500) as separate gzip members. Serialization is deterministic."""

import gzip
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

VERSION = b"WARC/1.1\r\n"
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Characters allowed unescaped in a URI, in addition to letters, digits and "-._~".
URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="


class CorruptArchiveError(ValueError):
    """Raised when an archive's contents do not match its headers or manifest."""


def format_digest(digest: bytes) -> str:
    return f"sha1:{b32encode(digest).decode()}"


def compute_digest(data: bytes) -> str:
    return format_digest(sha1(data).digest())


def make_record_id(*key_parts) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, ' '.join(map(str, key_parts)))}>"


def escape_target_uri(url: str | None) -> str:
    """Percent-encode `url` for use in a header, or return `about:blank` if it is None or empty."""
    return quote(url, safe=URI_PUNCTUATION) if url else "about:blank"


def build_http_header(payload_bytes: int) -> bytes:
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}"
    return header.encode() + BLANK_LINE


def gzip_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and gzip a record, omitting None-valued headers and adding the block digest and length."""
    headers = {
        **headers,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    encoded_headers = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ).encode()
    return zlib.compress(
        b"".join([VERSION, encoded_headers, BLANK_LINE, block, BLANK_LINE]),
        wbits=16 + zlib.MAX_WBITS,
    )


def read_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and block of each record in a gzipped archive, validating its length and block digest."""
    with gzip.open(archive) as stream:
        while version := stream.readline():
            if version != VERSION:
                raise CorruptArchiveError(f"A record starts with {version[:20]!r}")
            headers = {}
            while line := stream.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(":")
                headers[name] = value.strip()
            block = stream.read(int(headers["Content-Length"]))
            if (
                stream.read(len(BLANK_LINE)) != BLANK_LINE
                or compute_digest(block) != headers["WARC-Block-Digest"]
            ):
                raise CorruptArchiveError(
                    f"Record {headers['WARC-Record-ID']} does not match its length or digest"
                )
            yield headers, block
