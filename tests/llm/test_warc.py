"""Tests for WARC archives. Pages and records are synthetic; some are deliberately corrupted."""

import io
import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from feedpulse.llm import jobs, jobs_sql, warc
from feedpulse.llm.tables import SCHEMAS
from tests.llm.support import (
    prose,
    run_sql,
    read_parquet_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, create_df


def make_warc_record(block: bytes, version="WARC/1.0", **header_overrides) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:test:1>",
        "WARC-Date": "2024-03-01T00:00:00Z",
        "Content-Length": len(block),
    } | {name.replace("_", "-"): value for name, value in header_overrides.items()}
    lines = [
        version,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_sample_pages_round_trip_through_valid_archives(spark, sample_dir, tmp_path):
    report = jobs.warc_round_trip(spark, sample_dir, str(tmp_path / "out"))
    assert_same_rows(report, run_sql(sample_dir, jobs_sql.WARC_ROUND_TRIP))

    (archive,) = (path.read_bytes() for path in (tmp_path / "out").glob("*.warc.zst"))
    magic, size = struct.unpack_from("<II", archive)
    assert magic == 0x184D2A5D
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(archive[8 : 8 + size])
    )
    content = decompressor.stream_reader(
        io.BytesIO(archive), read_across_frames=True
    ).read()
    assert all(
        page["html"].encode() in content
        for page in read_parquet_rows(sample_dir, "pages")
    )


def test_round_trips_edge_case_pages_and_revisits(spark, tmp_path):
    long_text = prose(1, 200_000)
    nested_record = make_warc_record(b"inner").decode()
    pages = [
        (5, "http://a.example/5", "<p>é😀</p>"),
        (-3, "http://a.example/x\r\nWARC-Type: evil", "<p>é😀</p>"),
        (None, "http://a.example/no-id", "<p>é😀</p>"),
        (7, None, None),
        (8, "", ""),
        (9, "u", long_text),
        (9, "u", long_text),
        (10, "u", nested_record),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, pages, SCHEMAS["pages"]), "payload", "content", "original"
    )
    warc.write_archives(
        pages_df, str(tmp_path / "out"), min_revisit_bytes=1, archive_bytes=500
    )
    records = warc.read_archives(spark, str(tmp_path / "out")).select(
        *map(warc.page_id_of, ("record_id", "refers_to")),
        "target_uri",
        "payload_bytes",
        "payload",
    )
    assert_same_rows(
        records.collect(),
        [
            (5, -3, "http://a.example/5", 13, None),
            (
                -3,
                None,
                "http://a.example/x%0D%0AWARC-Type:%20evil",
                13,
                "<p>é😀</p>".encode(),
            ),
            (None, None, "http://a.example/no-id", 13, "<p>é😀</p>".encode()),
            (7, None, "about:blank", 0, b""),
            (8, None, "about:blank", 0, b""),
            *[(9, None, "u", len(long_text), long_text.encode())] * 2,
            (10, None, "u", len(nested_record), nested_record.encode()),
        ],
    )


@pytest.mark.parametrize("pages", [[], [(2, None, ""), (1, None, None), (3, "u", "x")]])
def test_empty_tables_and_empty_payloads(spark, tmp_path, pages):
    data_dir = write_corpus(tmp_path, pages=pages)
    expected = run_sql(data_dir, jobs_sql.WARC_ROUND_TRIP)
    assert_same_rows(jobs.warc_round_trip(spark, data_dir), expected)


def test_reports_corrupt_records_and_continues_reading(spark, tmp_path):
    samples = [make_warc_record(prose(n, 40).encode()) for n in range(99)]
    dictionary = zstandard.train_dictionary(2000, samples)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True, write_content_size=False
    )
    compress = compressor.compress
    valid_frame = compress(make_warc_record(b"0" * 300_000))
    corrupt_frames = {
        "Content-Length": compress(make_warc_record(b"abc", Content_Length=2)),
        "lacks warc-type": compress(make_warc_record(b"abc", WARC_Type=None)),
        "no date": compress(make_warc_record(b"abc", WARC_Date="yesterday")),
        "no WARC record": compress(make_warc_record(b"abc", version="HTTP/1.1")),
        "Digest": compress(make_warc_record(b"abc", WARC_Payload_Digest="sha1:AAAA")),
        "length of the record": compress(
            make_warc_record(b"one") + make_warc_record(b"two")
        ),
        "checksum": valid_frame[:-1] + bytes([valid_frame[-1] ^ 1]),
        "full frame": compress(make_warc_record(b"0" * 2_000_000)),
    }
    compressed_dict = zstandard.compress(dictionary.as_bytes())
    dict_frame = struct.pack("<II", 0x184D2A5D, len(compressed_dict)) + compressed_dict
    body = b"".join(frame + valid_frame for frame in corrupt_frames.values())
    (tmp_path / "damaged.warc.zst").write_bytes(dict_frame + body + valid_frame[:-9])
    (tmp_path / "empty.warc.zst").write_bytes(b"")

    rows = warc.read_archives(
        spark, str(tmp_path), "report", max_record_bytes=1 << 20
    ).collect()
    assert [row.payload_bytes for row in rows] == [None, 300_000] * len(
        corrupt_frames
    ) + [None]
    for row, expected_error in zip(rows[::2], [*corrupt_frames, "cut off"]):
        assert expected_error in row.error
    with pytest.raises(PythonException, match="damaged.warc.zst, byte"):
        warc.read_archives(spark, str(tmp_path)).collect()
