"""Metadata records, such as cursors, stored as sequentially numbered single-line JSON files."""

import json
from bisect import bisect_left
from itertools import count

from pyspark.sql import SparkSession

from larder.storage.files import Folder

format_entry_name = "{:010d}.json".format


class Journal:
    """An append-only log of JSON records, as of the time it was opened. The latest record is the current state.

    Appending claims the next sequence number, so it fails if another writer has appended in the meantime.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        # Entry numbers are contiguous, so binary search finds the last one without listing the folder.
        upper_bound = next(
            1 << exponent
            for exponent in count()
            if not self._folder.has(format_entry_name(1 << exponent))
        )
        self.length = bisect_left(
            range(1, upper_bound),
            True,
            key=lambda entry_no: not self._folder.has(format_entry_name(entry_no)),
        )
        self.latest: dict | None = (
            json.loads(self._folder.read_text(format_entry_name(self.length)))
            if self.length
            else None
        )

    def append(self, record: dict) -> None:
        self._folder.add_text(
            format_entry_name(self.length + 1), json.dumps(record) + "\n"
        )
        self.length += 1
        self.latest = record
