"""Read and write web pages as Zstandard-compressed WARC archives (``.warc.zst``).

An archive starts with a skippable frame containing the compression dictionary, followed by one
frame per record. The reader loads the dictionary, decompresses each frame, and validates the
record's headers, lengths and digest. File I/O goes through Spark, so any file system it supports
works and a failed task leaves no partially written archive.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from typing import Literal
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    sha2,
    substring,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedpulse.llm.frames import scratch_tables
from feedpulse.sources.files import Folder

RECORD_SCHEMA = (
    "archive string, offset long, frame_bytes long, record_type string, record_id string, "
    "target_uri string, date string, refers_to string, payload_digest string, payload_bytes long, "
    "payload binary, error string"
)
SUFFIX = ".warc.zst"

# Zstandard format constants. There are 16 skippable frame magic numbers; WARC uses the
# fourteenth for its dictionary frame.
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER = "<II"
_RUN_LENGTH_BLOCK = 1

# From the WARC standard: versions, mandatory headers, date format and the revisit profile.
_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DATE = re.compile(
    r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?(Z|[+-]\d\d:\d\d))?)?)?"
)
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_LENGTH = re.compile(r"[0-9]{1,18}")
_BATCH_BYTES = 8 << 20
_DICTIONARY_BYTES = 1 << 16
_SAMPLE_BYTES = 1 << 13


class CorruptArchiveError(ValueError):
    """Raised when an archive violates the Zstandard or WARC format."""


def read_archives(
    spark: SparkSession,
    location: str,
    on_error: Literal["raise", "report"] = "raise",
    max_record_bytes: int = 1 << 28,
) -> DataFrame:
    """Read all records from the ``.warc.zst`` files in ``location`` as ``RECORD_SCHEMA`` rows.

    ``payload`` is the record block without HTTP headers, and ``payload_digest`` is its base32 SHA-1.
    Revisit records have no payload; their digest and size are those declared for the original.

    Corrupt data or a record larger than ``max_record_bytes`` fails the job. With
    ``on_error="report"``, it instead produces a row with only ``archive``, ``offset`` and ``error``
    set, and reading resumes at the next frame. Empty files and directories yield no records. Each
    task holds one compressed file in memory at a time.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def decode_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in _iter_records(content.as_py(), max_record_bytes):
                    if "error" in record and on_error == "raise":
                        raise CorruptArchiveError(
                            f"{path}, byte {record['offset']}: {record['error']}"
                        )
                    yield {"archive": path, **record}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _batch_by_size(
            decode_records(batches), _estimate_record_bytes, _BATCH_BYTES
        ):
            yield pa.RecordBatch.from_pylist(records, schema)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(location)
    )
    return files.select("path", "content").mapInArrow(read_partition, RECORD_SCHEMA)


def _iter_records(archive: bytes, max_bytes: int) -> Iterator[dict]:
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        try:
            magic, size = struct.unpack_from(_SKIPPABLE_HEADER, archive, offset)
            is_skippable = magic in _SKIPPABLE_MAGIC_RANGE
            end = offset + 8 + size if is_skippable else _frame_end(archive, offset)
            if end > len(archive):
                raise CorruptArchiveError("the frame is cut off")
            if not is_skippable:
                record = _parse_record(
                    _decompress_frame(decompressor, archive[offset:end], max_bytes)
                )
                yield {"offset": offset, "frame_bytes": end - offset, **record}
            elif magic == _DICTIONARY_FRAME_MAGIC:
                decompressor = _make_decompressor(archive[offset + 8 : end], max_bytes)
        except (CorruptArchiveError, struct.error, zstandard.ZstdError) as exc:
            yield {"offset": offset, "error": str(exc)}
            end = archive.find(zstandard.FRAME_HEADER, offset + 1)
        offset = end if end > 0 else len(archive)


def _make_decompressor(dictionary: bytes, max_bytes: int) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = _decompress_frame(
            zstandard.ZstdDecompressor(), dictionary, max_bytes
        )
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )


def _frame_end(archive: bytes, offset: int) -> int:
    """Return the end offset of the frame at ``offset``, reading only its frame and block headers."""
    header = archive[offset : offset + 18]
    checksum_bytes = 4 * zstandard.get_frame_parameters(header).has_checksum
    offset = offset + zstandard.frame_header_size(header)
    is_last = False
    while not is_last and offset <= len(archive):
        block_header = int.from_bytes(archive[offset : offset + 3], "little")
        is_last = block_header & 1
        block_type = block_header >> 1 & 3
        block_size = block_header >> 3
        offset += 3 + (1 if block_type == _RUN_LENGTH_BLOCK else block_size)
    return offset + checksum_bytes


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise CorruptArchiveError(f"the frame holds more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _split_message(message: bytes) -> tuple[bytes, dict[str, str], bytes]:
    """Split a WARC or HTTP message into its start line, headers (lowercase keys) and body."""
    head, _, body = message.partition(_BLANK_LINE)
    start_line, *header_lines = re.sub(rb"\r\n[ \t]+", b" ", head).split(b"\r\n")
    fields = (line.decode(errors="replace").partition(":") for line in header_lines)
    return (
        start_line,
        {name.lower(): value.strip() for name, colon, value in fields if colon},
        body,
    )


def _parse_record(record: bytes) -> dict:
    version, headers, body = _split_message(record)
    if version not in _VERSIONS:
        raise CorruptArchiveError("the frame holds no WARC record")
    if missing := [name for name in _REQUIRED_HEADERS if not headers.get(name)]:
        raise CorruptArchiveError(f"the record lacks {', '.join(missing)}")
    if not _DATE.fullmatch(headers["warc-date"]):
        raise CorruptArchiveError("WARC-Date is no date")
    length = _content_length(headers)
    if length is None or body[length:] != _BLANK_LINE:
        raise CorruptArchiveError(
            "Content-Length is not the length of the record's block"
        )

    http_headers, payload = {}, body[:length]
    if headers.get("content-type", "").startswith("application/http"):
        _, http_headers, payload = _split_message(payload)
    algorithm, _, declared_digest = (
        headers.get("warc-payload-digest", "").upper().partition(":")
    )
    if headers["warc-type"] == "revisit":
        payload = None
        size = _content_length(http_headers)
        digest = declared_digest if algorithm == "SHA1" else None
    else:
        sha1 = hashlib.sha1(payload)
        size = len(payload)
        digest = base64.b32encode(sha1.digest()).decode()
        if algorithm == "SHA1" and declared_digest not in (
            digest,
            sha1.hexdigest().upper(),
        ):
            raise CorruptArchiveError("the payload does not match WARC-Payload-Digest")
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "target_uri": headers.get("warc-target-uri"),
        "date": headers["warc-date"],
        "refers_to": headers.get("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload,
    }


def _content_length(headers: dict[str, str]) -> int | None:
    raw_length = headers.get("content-length", "")
    return int(raw_length) if _LENGTH.fullmatch(raw_length) else None


def _estimate_record_bytes(record: dict) -> int:
    return 1000 + len(record.get("payload") or b"")


def write_archives(
    pages: DataFrame,
    location: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    archive_bytes: int = 32 << 20,
    dictionary_pages: int = 1000,
) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to the new directory ``location``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    ``page_id`` becomes a response record and its duplicates become revisit records. Each file is
    roughly ``archive_bytes`` in size. The compression dictionary is trained on the first 8 KiB of
    up to ``dictionary_pages`` pages.

    Null html is written as an empty payload, and a null or empty url as ``about:blank``. URL
    characters not allowed in a header are percent-encoded. Pages with a null ID are always response
    records, and duplicate rows produce identical records. Other columns are ignored. Empty input
    produces a directory with no records.
    """
    spark = pages.sparkSession
    payload = coalesce("html", lit("")).cast("binary")
    can_deduplicate = col("page_id").isNotNull() & (
        F.length(payload) >= min_revisit_bytes
    )
    # SHA-1 is vulnerable to collision attacks, so compare payloads by SHA-256.
    pages = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
        can_deduplicate.alias("eligible"),
    )
    dictionary = _train_dictionary(pages, dictionary_pages)

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compression_dict = (
            zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        )
        compress = zstandard.ZstdCompressor(
            dict_data=compression_dict, write_checksum=True
        ).compress
        dictionary_frame = (
            _skippable_frame(_DICTIONARY_FRAME_MAGIC, dictionary) if dictionary else b""
        )
        rows = (page.as_py() for batch in batches for page in batch.to_struct_array())
        for frames in _batch_by_size(
            (compress(_serialize_record(page, date)) for page in rows),
            len,
            archive_bytes,
        ):
            yield pa.record_batch({"archive": [b"".join([dictionary_frame, *frames])]})

    with scratch_tables(spark) as materialize:
        # Materialize so Spark knows the table size and, if it can broadcast, avoids shuffling payloads.
        originals = materialize(
            pages.where("eligible")
            .groupBy("content")
            .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
            .where(col("original") < col("last"))
            .drop("last")
        )
        refers_to = when(col("page_id") > col("original"), col("original"))
        records = pages.join(originals, "content", "left").select(
            "page_id", "url", "payload", refers_to.alias("refers_to")
        )
        _write_files(records.mapInArrow(build_archives, "archive binary"), location)


def page_id_of(record_id: Column | str) -> Column:
    """Extract the page ID from a record ID written by ``write_archives``, or null if it has none."""
    return regexp_extract(record_id, r"^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")


def _train_dictionary(pages: DataFrame, max_samples: int) -> bytes:
    """Train a compression dictionary on sampled ``pages``; return empty bytes if there are too few."""
    # A minimum sampling fraction lets the scan of a large table stop early.
    fraction = min(max(max_samples / max(pages.count(), 1), 0.01), 1.0)
    sample = pages.select(substring("payload", 1, _SAMPLE_BYTES)).sample(
        fraction, seed=0
    )
    prefixes = [bytes(prefix) for (prefix,) in sample.take(max_samples)]
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, prefixes, k=200, d=8)
    except zstandard.ZstdError:
        return b""
    return dictionary.as_bytes()


def _serialize_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_message(
        "HTTP/1.1 200 OK", http_headers, b"" if is_revisit else payload
    )
    urn_suffix = (
        f"sha1:{digest}" if page["page_id"] is None else f"page:{page['page_id']}"
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:{urn_suffix}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = f"<urn:page:{page['refers_to']}>"
    return _serialize_message("WARC/1.1", headers, block + _BLANK_LINE)


def _serialize_message(start_line: str, headers: dict, body: bytes) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE + body


def _skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(content)) + content


def _write_files(archives: DataFrame, location: str) -> None:
    """Write each row's bytes to a separate file using Spark's commit protocol.

    The text sink writes bytes unchanged but appends a line separator to each row. An empty
    skippable frame is used as the separator because all Zstandard readers ignore it.
    """
    empty_frame = _skippable_frame(_SKIPPABLE_MAGIC_RANGE[0], b"").decode("ascii")
    writer = archives.select(col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(location, compression="none", lineSep=empty_frame)
    folder = Folder(archives.sparkSession, location)
    for name in folder.matches("part-*.txt"):
        folder.rename(name, name.removesuffix(".txt") + SUFFIX)


def _batch_by_size(
    items: Iterable, size_fn: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Batch consecutive items, flushing each batch once its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
