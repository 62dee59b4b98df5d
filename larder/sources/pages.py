"""Fetch the pages of a paginated listing. This module runs inside Spark tasks.

A page is a JSON array of records. A fetcher takes request parameters and returns the page's raw text.
"""

import json
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import count
from urllib.parse import urlencode
from urllib.request import Request, urlopen

from pyarrow.fs import FileSystem

Fetcher = Callable[[Mapping[str, object]], str]

_RECORD_SEPARATOR_PATTERN = re.compile(r"\s*,?\s*")


@dataclass(frozen=True)
class HttpPageFetcher:
    """Fetch pages over HTTP. A failed request fails its task, which Spark then retries."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60

    def __call__(self, params: Mapping[str, object]) -> str:
        http_request = Request(
            f"{self.url}?{urlencode(params)}", headers=dict(self.headers)
        )
        with urlopen(http_request, timeout=self.timeout_seconds) as response:
            return response.read().decode()


class FilePageFetcher:
    """Read pages saved as `<base_path>/<listing parameters>/<offset>.json`. Missing pages are treated as empty."""

    def __init__(self, base_path: str):
        self.file_system, self._root = FileSystem.from_uri(
            re.sub(r"^s3a:", "s3:", base_path)
        )

    def path(self, params: Mapping[str, object]) -> str:
        listing_params = sorted(
            item for item in params.items() if item[0] not in ("offset", "limit")
        )
        return f"{self._root}/{urlencode(listing_params)}/{params['offset']}.json"

    def __call__(self, params: Mapping[str, object]) -> str:
        try:
            with self.file_system.open_input_stream(self.path(params)) as stream:
                return stream.read().decode()
        except FileNotFoundError:
            return "[]"


def split_records(page: str) -> list[str]:
    """Split a page into records, preserving each record's raw JSON text."""
    body = page.strip()
    if not (body.startswith("[") and body.endswith("]")):
        raise ValueError(f"A page must be a JSON list, not {body[:80]!r}")
    body = body[1:-1].strip()
    decoder = json.JSONDecoder()
    records, start = [], 0
    while start < len(body):
        _, end = decoder.raw_decode(body, start)
        records.append(body[start:end])
        start = _RECORD_SEPARATOR_PATTERN.match(body, end).end()
    return records


def read_listing_shard(
    fetcher: Fetcher,
    listing: Mapping[str, str],
    page_size: int,
    reader: int,
    readers: int,
) -> Iterator[tuple[int, str]]:
    """Yield the offset and raw JSON of each record on every `readers`-th page, stopping at the first empty page.

    The offset advances by the number of records received, so partial pages do not cause skipped records.
    """
    for offset in count(reader * page_size, readers * page_size):
        page_end = offset + page_size
        while offset < page_end:
            limit = page_end - offset
            records = split_records(
                fetcher({**listing, "offset": offset, "limit": limit})
            )
            if not records:
                return
            if len(records) > limit:
                raise ValueError(
                    f"Asked for {limit} records at offset {offset}, but got {len(records)}"
                )
            yield from enumerate(records, start=offset)
            offset += len(records)
