import gzip
import io
from hashlib import sha1, sha256
from shutil import copytree, ignore_patterns

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import lit

from larder.llm.warc import ArchiveSettings, read_manifest, read_warc, write_warc
from larder.llm.warc_records import CorruptArchiveError, gzip_record, read_records
from tests.llm.corpus import generate_text, rows_equal

SMALL_FILE_SETTINGS = ArchiveSettings(shard_bytes=80_000, file_bytes=10_000)
DUPLICATE_HTML = "é" * 500
# Synthetic pages; one URL attempts header injection.
RESPONSES = [
    *(
        (
            index,
            f"https://site{index % 3}.example/{index % 40}",
            generate_text(index, 150),
        )
        for index in range(120)
    ),
    (200, None, None),
    (201, "https://a.example/é x\r\nWARC-Type: fake", "\r\n\r\nWARC/1.1\r\n"),
    (None, "https://a.example/long", generate_text(1, 30_000)),
    *[(202, "https://a.example/small", "x" * 999)] * 2,
    (310, "https://a.example/original", DUPLICATE_HTML),
]
REVISITS = [
    (page_id, "https://z.example/copy", DUPLICATE_HTML) for page_id in (None, -7, 309)
] + RESPONSES[-1:]


def create_pages_df(spark, rows):
    extra_columns = {
        name: lit("extra") for name in ("payload", "shard", "size", "content")
    }
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).withColumns(extra_columns)


def read_folder_contents(folder):
    return {path.name: path.read_bytes() for path in folder.iterdir() if path.is_file()}


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives")
    write_warc(
        create_pages_df(spark, RESPONSES + REVISITS),
        str(archive_dir),
        SMALL_FILE_SETTINGS,
    )
    return archive_dir


def test_pages_round_trip_as_response_and_revisit_records(spark, archives):
    expected = [
        (page_id, "revisit", 310, 1000, sha1(DUPLICATE_HTML.encode()).hexdigest(), None)
        for page_id, *_ in REVISITS
    ]
    for page_id, _, html in RESPONSES:
        payload = (html or "").encode()
        expected.append(
            (
                page_id,
                "response",
                None,
                len(payload),
                sha1(payload).hexdigest(),
                payload,
            )
        )
    assert rows_equal(
        read_warc(spark, str(archives)).drop("url", "file").collect(), expected
    )


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(spark, archives):
    files = read_folder_contents(archives)
    manifest = sorted(read_manifest(spark, str(archives)).collect())
    checksums = {name: sha256(data).hexdigest() for name, data in files.items()}
    assert {row.file: row.sha256 for row in manifest} == checksums
    assert len(manifest) > len({row.shard for row in manifest}) > 1
    assert all(
        row.bytes <= SMALL_FILE_SETTINGS.file_bytes or row.records == 1
        for row in manifest
    )

    records = [
        headers
        for row in manifest
        for headers, _ in read_records(io.BytesIO(files[row.file]))
    ]
    records_by_id = {headers["WARC-Record-ID"]: headers for headers in records}
    assert len(records_by_id) == len(records)
    assert {
        records_by_id[headers["WARC-Refers-To"]]["WARC-Type"]
        for headers in records
        if "WARC-Refers-To" in headers
    } == {"response"}
    sort_keys = [
        (headers["WARC-Target-URI"], int(headers["WARC-Page-ID"]))
        for headers in records
        if "//site" in str(headers)
    ]
    assert len(sort_keys) == 120 and sort_keys == sorted(sort_keys)


def test_rerun_after_crash_writes_byte_identical_files(spark, archives, tmp_path):
    archive_dir = copytree(
        archives, tmp_path / "crashed", ignore=ignore_patterns("manifest", "*-00001-*")
    )
    with pytest.raises(AnalysisException):
        read_warc(spark, str(archive_dir))
    write_warc(
        create_pages_df(spark, (RESPONSES + REVISITS)[::-1]).repartition(3),
        str(archive_dir),
        SMALL_FILE_SETTINGS,
    )
    assert read_folder_contents(archive_dir) == read_folder_contents(archives)


def test_committed_archives_are_not_overwritten(spark, archives):
    with pytest.raises(FileExistsError):
        write_warc(create_pages_df(spark, RESPONSES), str(archives))


def test_corruption_is_detected(spark, archives, tmp_path):
    # Both archives are corrupted on purpose.
    corrupt_record = gzip.decompress(
        gzip_record({"WARC-Record-ID": "<one>"}, b"payload")
    ).replace(b"payload", b"PAYLOAD")
    with pytest.raises(CorruptArchiveError):
        list(read_records(io.BytesIO(gzip.compress(corrupt_record))))
    archive_dir = copytree(archives, tmp_path / "emptied")
    next(archive_dir.glob("*.warc.gz")).write_bytes(b"")
    with pytest.raises(PythonException, match="has 0 records"):
        read_warc(spark, str(archive_dir)).collect()


def test_empty_input_writes_empty_archive_set(spark, tmp_path):
    assert write_warc(create_pages_df(spark, []), str(tmp_path)).collect() == []
    assert read_warc(spark, str(tmp_path)).collect() == []
