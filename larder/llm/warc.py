"""Write web pages to a sorted, sharded WARC dataset and read it back.

Output depends only on the pages and settings, not on partitioning, cluster size or retries. Each task
writes to a temporary file and then renames it to a name that includes its checksum, so task retries are
idempotent. The manifest is written last, and renaming it into place commits the dataset; readers open
only the files it lists. The output directory must be accessible to both Spark and PyArrow.
"""

import re
from base64 import b32decode
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import count, groupby
from math import ceil
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, length, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.llm.rows import get_shuffle_partitions, materialize_text_lookup
from larder.llm.texts import BATCH_BYTES, iter_text_batches
from larder.llm.warc_records import (
    BLANK_LINE,
    REVISIT_PROFILE,
    CorruptArchiveError,
    gzip_record,
    build_http_header,
    format_digest,
    compute_digest,
    read_records,
    make_record_id,
    escape_target_uri,
)
from larder.storage.files import Folder, UniqueFolder
from larder.storage.scratch import materialize_with_metric

MANIFEST = "manifest"
MANIFEST_COLUMNS = (
    "file string, shard long, records long, bytes long, sha256 string, first_url string"
)
RECORD_COLUMNS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "file string, payload binary"
)
# Shard boundaries are computed from a sample of at most one million sort keys.
MAX_SHARDS = 50_000
SAMPLES_PER_SHARD = 20
HEADER_BYTES = 500


@dataclass(frozen=True)
class ArchiveSettings:
    """WARC output settings. Shards are about `shard_bytes` uncompressed; files are at most `file_bytes` compressed.

    A file can exceed the limit only if it holds a single page record. Every record is dated `date`. Identical
    payloads of at least `revisit_bytes` are deduplicated.
    """

    prefix: str = "pages"
    date: str = "1970-01-01T00:00:00Z"
    shard_bytes: int = 32 << 20
    file_bytes: int = 8 << 20
    revisit_bytes: int = 1000


def write_warc(
    pages: DataFrame, output_dir: str, settings: ArchiveSettings = ArchiveSettings()
) -> DataFrame:
    """Write one record per row of `pages` (`page_id`, `url`, `html`), ordered by URL and id, and return the manifest.

    Among rows sharing a large payload, the one with the highest (id, URL) becomes the response record. All others,
    including its exact duplicates, become revisit records. A null id sorts first and is omitted from the record,
    null `html` is written as empty, and a null or empty URL becomes `about:blank`. Other columns are ignored, and
    empty input produces an empty manifest. Raises `FileExistsError` if `output_dir` already has a manifest.
    """
    spark = pages.sparkSession
    target = Folder(spark, output_dir)
    if target.names(MANIFEST):
        raise FileExistsError(f"{output_dir} already holds a set of archives")
    target.create()

    records = _with_sort_key(pages)
    metadata, total_bytes = materialize_with_metric(
        records.drop("payload"), expr(f"coalesce(sum(size + {HEADER_BYTES}), 1)")
    )
    boundaries = spark.sparkContext.broadcast(
        _compute_shard_boundaries(metadata, total_bytes, settings.shard_bytes)
    )

    @arrow_udf("int")
    def assign_shard(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries.value, key) for key in keys.to_pylist()],
            pa.int32(),
        )

    # Revisit records need only the payload size and digest, so drop duplicate payloads before the sort.
    sorted_records = (
        records.join(
            _find_original_records(metadata, settings.revisit_bytes), "content", "left"
        )
        .withColumn(
            "digest",
            expr("if(original <> struct(page_id, url), unhex(sha1(payload)), NULL)"),
        )
        .select(
            assign_shard("sort_key").alias("shard"),
            expr("* EXCEPT (payload)"),
            expr("if(digest IS NULL, payload, X'') AS payload"),
        )
        .repartitionById(len(boundaries.value) + 1, "shard")
        .sortWithinPartitions("sort_key")
    )
    uri = target.uri
    staging_dir = UniqueFolder(spark, output_dir, f"_{MANIFEST}")
    sorted_records.mapInArrow(
        lambda batches: _write_shards(batches, uri, settings), MANIFEST_COLUMNS
    ).write.json(staging_dir.path)
    target.rename(staging_dir.name, MANIFEST)
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the manifest of a committed WARC dataset, with one row per file."""
    return spark.read.json(
        f"{archive_dir}/{MANIFEST}", MANIFEST_COLUMNS, mode="FAILFAST"
    )


def read_warc(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Stream and validate a committed WARC dataset, returning one `RECORD_COLUMNS` row per page record.

    `payload_bytes` and `payload_digest` (hex SHA-1) always describe the full payload. For revisit records, `payload`
    is null and `refers_to` identifies the page that stores it. A corrupt or truncated file fails the job.
    """
    manifest = read_manifest(spark, archive_dir)
    uri = Folder(spark, archive_dir).uri
    schema = to_arrow_schema(StructType.fromDDL(RECORD_COLUMNS))

    def read_partition(batches):
        rows, buffered_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for row in _read_file(uri, entry["file"], entry["records"]):
                rows.append(row)
                buffered_bytes += HEADER_BYTES + row["payload_bytes"]
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return manifest.repartition(get_shuffle_partitions(manifest), "file").mapInArrow(
        read_partition, RECORD_COLUMNS
    )


def _with_sort_key(pages: DataFrame) -> DataFrame:
    """Convert pages to payload rows and add a `sort_key` that is unique except for exact duplicates."""
    records = pages.selectExpr(
        "CAST(page_id AS long) AS page_id",
        "coalesce(url, '') AS url",
        "CAST(coalesce(html, '') AS binary) AS payload",
    ).selectExpr("*", "sha2(payload, 256) AS content", "length(payload) AS size")
    sortable_id_sql = "coalesce(lpad(hex(page_id ^ shiftleft(1L, 63)), 16, '0'), '')"
    return records.selectExpr(
        "*", f"concat_ws(chr(0), url, {sortable_id_sql}, content) AS sort_key"
    )


def _compute_shard_boundaries(
    metadata: DataFrame, total_bytes: int, shard_bytes: int
) -> list[str]:
    """Return the sort keys that range-partition the records into shards of roughly equal size.

    Spark's range partitioner resamples on every run. This instead samples deterministically by sort key
    hash, with probability proportional to record size.
    """
    num_shards = min(ceil(total_bytes / shard_bytes), MAX_SHARDS)
    bytes_per_sample = ceil(total_bytes / (num_shards * SAMPLES_PER_SHARD))
    sample = (
        metadata.where(
            f"pmod(xxhash64(sort_key), {bytes_per_sample}) < size + {HEADER_BYTES}"
        )
        .groupBy("sort_key")
        .agg(
            expr(f"sum(greatest(size + {HEADER_BYTES}, {bytes_per_sample})) AS weight")
        )
        .toArrow()
        .sort_by("sort_key")
    )
    weights = sample["weight"].to_numpy()
    shard_ids = np.floor(
        (np.cumsum(weights) - weights) / max(weights.sum(), 1) * num_shards
    )
    return sample["sort_key"].take(1 + np.flatnonzero(np.diff(shard_ids))).to_pylist()


def _find_original_records(metadata: DataFrame, revisit_bytes: int) -> DataFrame:
    """Return the `original` record that stores each duplicated payload of at least `revisit_bytes`."""
    groups = metadata.where(col("size") >= revisit_bytes).groupBy("content")
    duplicates = groups.agg(
        expr("max(struct(page_id, url)) AS original"), expr("count(*) AS rows")
    ).where("rows > 1")
    return materialize_text_lookup(
        duplicates.drop("rows"), octet_length("original.url") + length("content")
    )


def _write_shards(
    batches: Iterable[pa.RecordBatch], uri: str, settings: ArchiveSettings
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in iter_text_batches(batches) for row in batch.to_pylist())
    for shard, pages in groupby(rows, itemgetter("shard")):
        writers = (
            _ArchiveWriter(uri, settings, shard, file_index) for file_index in count()
        )
        writer = next(writers)
        for _, duplicates in groupby(pages, itemgetter("sort_key")):
            for duplicate_index, page in enumerate(duplicates):
                record = _build_page_record(page, duplicate_index, settings.date)
                if writer.records and writer.size + len(record) > settings.file_bytes:
                    yield writer.commit()
                    writer = next(writers)
                writer.add(record, page["url"])
        yield writer.commit()


def _build_page_record(page: dict, duplicate_index: int, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(
            date, page["page_id"], page["url"], page["content"], duplicate_index
        ),
        "WARC-Date": date,
        "WARC-Target-URI": escape_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": (
            format_digest(page["digest"]) if page["digest"] else compute_digest(payload)
        ),
        "Content-Type": "application/http;msgtype=response",
    }
    if original is None or (original["page_id"], original["url"], 0) == (
        page["page_id"],
        page["url"],
        duplicate_index,
    ):
        return gzip_record(headers, build_http_header(len(payload)) + payload)
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(
            date, original["page_id"], original["url"], page["content"], 0
        ),
        "WARC-Refers-To-Target-URI": escape_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return gzip_record(headers, build_http_header(page["size"]))


class _ArchiveWriter:
    """Writer for one WARC file, which starts with a `warcinfo` record and has a temporary name until committed."""

    def __init__(
        self, uri: str, settings: ArchiveSettings, shard: int, file_index: int
    ):
        self.files, self.folder = FileSystem.from_uri(uri)
        self.shard = shard
        self.stem = f"{settings.prefix}-{shard:05}-{file_index:05}"
        self.temporary = f"{self.folder}/_{self.stem}-{uuid4().hex}.open"
        self.stream = self.files.open_output_stream(
            self.temporary, compression=None, buffer_size=BATCH_BYTES
        )
        self.checksum = sha256()
        self.size = 0
        self.records = 0
        self.first_url = None
        headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": make_record_id(settings.date, self.stem),
            "WARC-Date": settings.date,
            "Content-Type": "application/warc-fields",
        }
        self._write(
            gzip_record(
                headers, b"software: larder\r\nformat: WARC File Format 1.1\r\n"
            )
        )

    def add(self, record: bytes, url: str) -> None:
        self._write(record)
        self.first_url = self.first_url or escape_target_uri(url)
        self.records += 1

    def commit(self) -> pa.RecordBatch:
        """Move the file to its final path, unless another task attempt already did, and return its manifest row."""
        self.stream.close()
        checksum = self.checksum.hexdigest()
        file_name = f"{self.stem}-{checksum[:16]}.warc.gz"
        if (
            self.files.get_file_info(f"{self.folder}/{file_name}").type
            == FileType.NotFound
        ):
            self.files.move(self.temporary, f"{self.folder}/{file_name}")
        else:
            self.files.delete_file(self.temporary)
        entry = {
            "file": file_name,
            "shard": self.shard,
            "records": self.records,
            "bytes": self.size,
        }
        return pa.RecordBatch.from_pylist(
            [entry | {"sha256": checksum, "first_url": self.first_url}]
        )

    def _write(self, data: bytes) -> None:
        self.stream.write(data)
        self.checksum.update(data)
        self.size += len(data)


def _read_file(uri: str, file_name: str, expected_records: int) -> Iterator[dict]:
    (fs, archive_dir), record_count = FileSystem.from_uri(uri), 0
    with fs.open_input_stream(
        f"{archive_dir}/{file_name}", compression=None
    ) as archive:
        for headers, block in read_records(archive):
            if headers["WARC-Type"] != "warcinfo":
                record_count += 1
                yield _parse_page_record(headers, block) | {"file": file_name}
    if record_count != expected_records:
        raise CorruptArchiveError(
            f"{file_name} has {record_count} records instead of {expected_records}"
        )


def _parse_page_record(headers: dict[str, str], block: bytes) -> dict:
    (http_header, _, payload), digest = (
        block.partition(BLANK_LINE),
        headers["WARC-Payload-Digest"],
    )
    is_response = headers["WARC-Type"] == "response"
    if is_response and compute_digest(payload) != digest:
        raise CorruptArchiveError(
            f"The payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        headers.get(name) for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": (
            len(payload)
            if is_response
            else int(re.search(rb"Content-Length: (\d+)", http_header)[1])
        ),
        "payload_digest": b32decode(digest.removeprefix("sha1:")).hex(),
        "payload": payload if is_response else None,
    }
