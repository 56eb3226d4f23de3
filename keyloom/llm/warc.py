"""Write web pages to WARC archives and read them back with digest verification."""

from __future__ import annotations

import fnmatch
import io
import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm import warc_format
from keyloom.llm.arrays import arrow_schema
from keyloom.llm.columns import annotate, id_or_max, text_or_empty
from keyloom.llm.scratch import ScratchSpace, materialize_table
from keyloom.operators.joins import splittable_join
from keyloom.sources.files import Folder

RECORDS_SCHEMA = (
    "path string, offset bigint, headers map<string,string>, http_head string, payload binary, "
    "error string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Punctuation that may appear in a URI without percent-encoding.
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_BATCH_BYTES = 4 << 20
# Spark limits file size by row count, so gzip members are packed into lines of roughly equal size.
_LINES_PER_ARCHIVE = 8
_PART_FILE_GLOB = "part-*.txt"
_MAX_CONCURRENT_RENAMES = 32


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    level: int = 3,
    archive_bytes: int = 32 << 20,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as a response, and the rest as revisits that refer to it. Pages below that size
    are always responses.

    Archives roll over at roughly ``archive_bytes`` and become visible together when the job
    commits. They keep Spark's part file names until `rename_archives` is called.

    A null html becomes an empty payload, a null url becomes ``about:blank``, and a null id sorts
    last. Rows that tie on the largest id, such as duplicate rows, are all responses. Other columns
    are ignored, and empty input produces a folder with no records.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    digest = F.sha2(text_or_empty("html"), 256)
    url = F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
    pages = pages.select(
        "page_id", url.alias("url"), text_or_empty("html").alias("html")
    )
    pages = pages.withColumn("digest", digest).withColumn("record_id", _record_id())

    def serialize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_format_page(page, date) for page in _iter_rows(batches))
        members = (warc_format.gzip_member(record, level) for record in records)
        for chunk in _batch_by_bytes(members, len, archive_bytes // _LINES_PER_ARCHIVE):
            yield pa.record_batch({"line": [_as_line(b"".join(chunk))]})

    with ScratchSpace(pages.sparkSession) as scratch:
        revisits = _find_revisits(
            pages.where(F.octet_length("html") >= min_revisit_bytes), scratch
        )
        join_keys = {"record_id": F.col("record_id")}
        pages = annotate(
            pages,
            join_keys,
            revisits,
            lambda revisit: {"original": revisit["original"]},
        )
        payload = F.col("html").cast("binary").alias("payload")
        lines = pages.select("page_id", "url", "record_id", "original", payload)
        lines = lines.mapInArrow(serialize_pages, "line binary").select(
            F.col("line").cast("string")
        )
        writer = lines.write.option("maxRecordsPerFile", _LINES_PER_ARCHIVE)
        writer.text(folder, compression="none", lineSep="\0")


def rename_archives(spark: SparkSession, folder: str) -> None:
    """Rename the output of `write_archives` to the ``.warc.gz`` extension other tools expect.

    Each file is renamed individually, which object stores implement as a copy. The call is
    idempotent and safe to interrupt, since `read_archives` accepts both names.
    """
    archives = Folder(spark, folder)

    def rename(name: str) -> None:
        archives.move(name, name.removesuffix(".txt") + ".warc.gz")

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename, fnmatch.filter(archives.names(), _PART_FILE_GLOB)))


def read_archives(
    spark: SparkSession,
    path: str,
    max_record_bytes: float = math.inf,
    streamed: bool = False,
) -> DataFrame:
    """Read the archives at ``path`` into one row per record. One task reads each file in order.

    Records that are corrupt, malformed or fail digest verification are returned with ``error`` set
    and do not abort the read. The same applies to records larger than ``max_record_bytes``, an
    optional guard against decompression bombs.

    By default Spark loads each file in full, which works on any store but fails above 2 GB. Set
    ``streamed`` for larger files; this requires a filesystem that PyArrow can open.
    """
    schema = arrow_schema(RECORDS_SCHEMA)

    def iter_records(files: Iterable[dict]) -> Iterator[dict]:
        for file in files:
            with _open_archive(file["path"], file.get("content")) as archive:
                for record in warc_format.read_records(archive, max_record_bytes):
                    yield {"path": file["path"], **vars(record)}

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _batch_by_bytes(
            iter_records(_iter_rows(batches)), _record_bytes, _BATCH_BYTES
        ):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    file_glob = f"{{*.warc.gz,{_PART_FILE_GLOB}}}"
    files = spark.read.format("binaryFile").load(path, pathGlobFilter=file_glob)
    return files.select("path", *([] if streamed else ["content"])).mapInArrow(
        read_partition, RECORDS_SCHEMA
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Return one row per response, revisit or unreadable record, resolving revisits to responses.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) describe the full payload. For a revisit
    they come from the original response, whose page id is given in ``refers_to``.
    """
    headers = F.col("headers")
    record_type = F.col("record_type")
    index = records.select(
        headers["warc-page-id"].try_cast("bigint").alias("page_id"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["warc-target-uri"].alias("url"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-refers-to"].alias("original"),
        "error",
    )
    index = index.where(
        record_type.isin("response", "revisit") | F.col("error").isNotNull()
    )
    index = materialize_table(index, "archive-index")
    response = F.max(F.struct("page_id", "payload_bytes", "payload_digest")).alias(
        "response"
    )
    valid_responses = index.where((record_type == "response") & F.col("error").isNull())
    responses = valid_responses.groupBy(F.col("record_id").alias("original")).agg(
        response
    )

    not_found_error = F.when(F.col("response").isNull(), "response not found")
    revisits = splittable_join(
        index.where(record_type == "revisit"), responses, ["original"], "left"
    )
    revisits = revisits.withColumns(
        {
            "payload_bytes": F.col("response.payload_bytes"),
            "payload_digest": F.col("response.payload_digest"),
            "refers_to": F.col("response.page_id"),
            "error": F.coalesce("error", not_found_error),
        }
    )
    non_revisits = index.where(~record_type.eqNullSafe("revisit"))
    return non_revisits.unionByName(revisits, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "error",
    )


def _record_id() -> Column:
    """Derive a deterministic UUID from the page, so that task retries write the same id."""
    hex_digest = F.md5(F.concat_ws(" ", id_or_max("page_id"), "digest", "url"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _find_revisits(pages: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each revisit's ``record_id`` to that of its ``original`` without shuffling payloads."""
    keys = pages.select("digest", id_or_max("page_id").alias("id"), "record_id")
    keys = scratch.table(keys, "page-digests")
    latest = keys.groupBy("digest").agg(
        F.max(F.struct("id", "record_id")).alias("latest")
    )
    duplicates = splittable_join(keys, latest, ["digest"]).where("id < latest.id")
    revisits = duplicates.select(
        "record_id", F.col("latest.record_id").alias("original")
    )
    return scratch.table(revisits.distinct(), "revisits")


def _format_page(page: dict, date: str) -> bytes:
    payload = page["payload"]
    is_revisit = page["original"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe=_URI_SAFE_CHARS),
        "WARC-Page-ID": page["page_id"],
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": page["original"],
        "WARC-Payload-Digest": warc_format.labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    block = _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
    return warc_format.format_record(headers, block)


def _as_line(members: bytes) -> bytes:
    """Strip the final zero byte from gzip members. Spark adds it back as the line separator.

    Using the text writer gives archives Spark's commit protocol on any store. A member's last byte
    is the high byte of its uncompressed size. If it is nonzero, an empty member is appended first.
    """
    return (members + warc_format.gzip_member(b"", 1) if members[-1] else members)[:-1]


def _open_archive(path: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    fs, file_path = FileSystem.from_uri(
        quote(path, safe=":/@").replace("s3a:", "s3:", 1)
    )
    return fs.open_input_file(file_path)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _record_bytes(record: dict) -> int:
    return len(record["payload"] or b"") + 1024


def _batch_by_bytes(
    items: Iterable, size_of: Callable[..., int], max_bytes: int
) -> Iterator[list]:
    """Group items into batches, yielding each as soon as it reaches ``max_bytes``."""
    batch, n_bytes = [], 0
    for item in items:
        batch.append(item)
        n_bytes += size_of(item)
        if n_bytes >= max_bytes:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch
