"""Write pages to compressed WARC archives and read them back in parallel, with multiple splits per file.

Tasks open files through Arrow, so the folder must be accessible to all executors: a mounted path, HDFS or an
object store.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from feedwright.execution import register_pickle_by_value
from feedwright.filesystem import Folder
from feedwright.llm.frames import join_narrow, spread
from feedwright.llm.warc_records import (
    BLANK_LINE,
    ArchiveFile,
    Record,
    encode_record,
    parse_fields,
)

register_pickle_by_value(__name__)

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)

_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_ESCAPES = {code: f"%{code:02X}" for code in (*range(0x21), 0x7F)}
_BATCH_BYTES = 4 << 20


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to an empty folder and return the record count.

    The payload is the UTF-8 encoded HTML. Payloads of at least `min_revisit_bytes` are deduplicated: the smallest
    `page_id` becomes the response record, and the rest become revisit records that reference it and have no payload.
    Each task writes to a hidden file and renames it on completion, so retries leave no duplicate or partial archives.

    Null HTML becomes an empty payload, a null URL becomes a URN, and spaces and control characters in URLs are
    percent-encoded. Duplicate rows each get a record, and all are responses if they have the smallest ID. Null IDs sort
    last. Other columns are ignored, and empty input produces an empty folder.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    target.create()
    location = target.absolute_path()
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in pa.table(batch).to_batches(256)
            for row in chunk.to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        fs, path = _resolve_filesystem(location)
        temp_path = f"{path}/_unfinished-{uuid.uuid4().hex}"
        record_count = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as archive:
            for row in chain([first_row], rows):
                archive.write(_encode_page(row, date))
                record_count += 1
        fs.move(temp_path, f"{path}/part-{TaskContext.get().partitionId():05}.warc.gz")
        yield pa.record_batch({"records": [record_count]})

    counts = _deduplicate_payloads(pages, min_revisit_bytes).mapInArrow(
        write_partition, "records long"
    )
    return counts.agg(F.sum("records")).first()[0] or 0


def read_warc(spark: SparkSession, path: str, split_bytes: int = 16 << 20) -> DataFrame:
    """Read the `*.warc.gz` files at `path` (a folder or glob), returning one `RECORD_SCHEMA` row per record.

    Files are divided into splits of `split_bytes`. Each task scans its split for the gzip magic bytes, validates
    candidates by decoding them, and reads every record that starts in the split, even if it ends beyond it. Payload
    size and base32 SHA-1 digest are computed from the bytes read, or taken from the headers for revisit records, which
    have no payload. Corrupt data fails the read with its file and offset. A folder without archives yields no rows.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(path)
        .where("length > 0")
    )
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = files.select("path", F.explode(starts).alias("start"))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            fs, file_path = _resolve_filesystem(split["path"])
            rows, buffered_bytes = [], 0
            with fs.open_input_file(file_path) as file:
                for record in ArchiveFile(file, split["path"]).records(
                    split["start"], split["start"] + split_bytes
                ):
                    rows.append(_decode_page(record, split["path"]))
                    buffered_bytes += len(record.block) + 1024
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    return splits.repartition(max(splits.count(), 1)).mapInArrow(
        read_splits, from_arrow_schema(RECORD_SCHEMA)
    )


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Replace duplicate payloads with a reference to the `original` page, grouping by digest rather than payload."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce("url", F.concat_ws(":", F.lit("urn:page"), "page_id")).alias("url"),
        payload.alias("payload"),
        F.length(payload).alias("size"),
        F.unhex(F.sha1(payload)).alias("digest"),
    )
    originals = (
        records.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min(F.struct(F.isnull("page_id"), "page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
    )
    duplicates = originals.where("copies > 1").select("digest", "original")
    is_revisit = F.col("original.page_id").isNotNull() & ~F.col(
        "original.page_id"
    ).eqNullSafe(F.col("page_id"))
    return join_narrow(
        spread(records), duplicates, ["digest"], by=["page_id"]
    ).withColumns(
        {
            "original": F.when(is_revisit, F.col("original")),
            "payload": F.when(~is_revisit, F.col("payload")),
        }
    )


def _encode_page(page: dict, date: str) -> bytes:
    digest = base64.b32encode(page["digest"]).decode()
    original = page["original"]

    def make_record_id(row: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {row['page_id']} {digest} {row['url']}').urn}>"

    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"].translate(_URI_ESCAPES),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _SAME_PAYLOAD_PROFILE,
            "WARC-Refers-To": make_record_id(original),
            "WARC-Refers-To-Target-URI": original["url"].translate(_URI_ESCAPES),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}"
    return encode_record(
        headers, http_header.encode() + BLANK_LINE + (page["payload"] or b"")
    )


def _decode_page(record: Record, file_path: str) -> dict:
    headers = record.headers
    http_header = b""
    payload = record.block
    if headers.get("content-type", "").startswith("application/http"):
        http_header, _, payload = record.block.partition(BLANK_LINE)
    if headers["warc-type"] == "revisit":
        payload = None
        size = _parse_int_field(parse_fields(http_header), "content-length")
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        size = len(payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {
        "file": file_path,
        "offset": record.start,
        "record_type": headers["warc-type"],
        "page_id": _parse_int_field(headers, "page-id"),
        "url": headers.get("warc-target-uri"),
        "refers_to": _parse_int_field(headers, "refers-to-page-id"),
        "payload_bytes": size,
        "payload_digest": digest,
        "headers": headers,
        "payload": payload,
    }


def _parse_int_field(fields: dict[str, str], name: str) -> int | None:
    text = fields.get(name, "")
    return int(text) if text.removeprefix("-").isdecimal() else None


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path (an unescaped URI) to an Arrow filesystem and path."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe="/:@"))
