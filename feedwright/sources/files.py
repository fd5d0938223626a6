"""Line-oriented text file source. Lines are delimited by line feeds only, and blank lines are preserved."""

import re
from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from feedwright.execution import register_pickle_by_value
from feedwright.filesystem import Folder, list_entries, read_first_bytes, is_hidden
from feedwright.functions.sql import literal

register_pickle_by_value(__name__)

BATCH_BYTES_PER_CORE = 128 << 20

# Spark's file stream skips files much older than the newest one it has seen. Late-arriving files must still load.
_MAX_FILE_AGE = "36500d"
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_GLOB_METACHARACTERS = re.compile(r"[\\*?\[\]{}]")
_LISTING_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
# Non-data paths created by writers: commit markers, checksums, metadata logs and staging directories.
_METADATA_PATH_PATTERN = re.compile(
    r"/(_(SUCCESS|temporary|spark_metadata|(started|committed)_\d+)|\.(spark-staging.*|.*crc))$"
)


class HiddenInputError(ValueError):
    """Raised when the input contains hidden files or folders that Spark cannot read."""


def read_lines(spark: SparkSession, input_path: str) -> DataFrame:
    """Read a file, folder or glob into a `line` column, preserving each line byte for byte."""
    return _read_text(spark, input_path).select("line")


def read_landing(
    spark: SparkSession, folder: str, with_origin: bool = False
) -> DataFrame:
    """Read all files under a landing folder as `file_path` and `line`. Filters on `file_path` prune whole files.

    `with_origin` adds the file's `url` and `landed_at` time, and the `split_start` offset of the line's input split.
    """
    text_df = _read_text(spark, folder)
    return text_df.selectExpr(
        _file_path_sql(spark, folder, "url"),
        *(text_df.columns if with_origin else ["line"]),
    )


def list_landing(spark: SparkSession, folder: str) -> DataFrame:
    """List the `file_path` of each non-empty file under a landing folder, without opening any files."""
    listing_df = spark.read.load(folder, format="binaryFile", recursiveFileLookup=True)
    return listing_df.selectExpr(_file_path_sql(spark, folder)).distinct()


def stream_new_files(
    spark: SparkSession, folder: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream the `url` of each file under a landing folder once, without opening any files."""
    Folder(spark, folder).create()
    _check_no_hidden_files(spark, folder)
    reader = create_file_stream_reader(spark, bytes_per_batch=bytes_per_batch)
    listing_df = reader.load(
        folder, "binaryFile", _LISTING_SCHEMA, recursiveFileLookup=True
    )
    return listing_df.selectExpr("_metadata.file_path AS url")


def read_new_files(new_files_df: DataFrame, folder: str) -> DataFrame:
    """Read the files in a `stream_new_files` micro-batch like `read_landing`, so streaming and batch loads match."""
    spark = new_files_df.sparkSession
    paths = [
        _GLOB_METACHARACTERS.sub(r"\\\g<0>", unquote(row.url))
        for row in new_files_df.collect()
    ]
    return _read_visible_text(spark, paths).selectExpr(
        _file_path_sql(spark, folder, "url"), "line"
    )


def create_file_stream_reader(
    spark: SparkSession,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataStreamReader:
    """Create a rate-limited reader for files of any age. The default batch limit is `BATCH_BYTES_PER_CORE` per core."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    default_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", bytes_per_batch or default_bytes)


def write_lines(lines_df: DataFrame, folder: str) -> None:
    """Write the `line` column as UTF-8 text files into a new folder."""
    lines_df.select("line").write.text(folder, lineSep="\n")


def restore_files(
    lines_df: DataFrame, folder: str, lines_per_part: int = 200_000
) -> None:
    """Restore archived lines (`file_path`, `line`) to a landing folder.

    Each file becomes a partition folder, `file_path=<escaped path>`, so that a large file can be written in parallel.
    The landing folder readers report the restored lines under their original path.
    """
    writer = (
        lines_df.select("file_path", "line")
        .hint("rebalance", "file_path")
        .write.partitionBy("file_path")
    )
    writer.mode("append").option("maxRecordsPerFile", lines_per_part).text(
        folder, lineSep="\n"
    )


def matches_glob(pattern: str) -> Column:
    """Match the entire `file_path` against a glob: `*` matches any characters except `/`, and the rest is literal."""
    return F.col("file_path").rlike(
        r"\A" + "[^/]*".join(map(re.escape, pattern.split("*"))) + r"\z"
    )


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    _check_no_hidden_files(spark, path)
    return _read_visible_text(spark, [path])


def _read_visible_text(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read text files, restoring any leading BOM that Spark strips so a line reads the same at any position."""
    text_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS url",
        "_metadata.file_modification_time AS landed_at",
        "_metadata.file_block_start AS split_start",
        "value AS line",
    )
    urls = text_df.inputFiles()
    bom_urls = [
        url
        for url, head in zip(urls, read_first_bytes(spark, urls, 3), strict=True)
        if head == _BYTE_ORDER_MARK
    ]
    if not bom_urls:
        return text_df
    has_bom = F.expr(
        f"url IN ({', '.join(literal(url.replace(':///', ':/', 1)) for url in bom_urls)})"
    )
    stripped_df = text_df.where(has_bom).withColumn(
        "line", F.col("line").cast("binary")
    )
    restored_df = stripped_df.mapInArrow(
        _mark_first_lines, stripped_df.schema
    ).withColumn("line", F.col("line").cast("string"))
    return text_df.where(~has_bom).union(restored_df)


def _mark_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen_urls = set()
    for batch in batches:
        urls = pc.if_else(pc.equal(batch["split_start"], 0), batch["url"], None)
        is_first_line = np.zeros(len(batch), bool)
        for url in set(urls.unique().drop_null().to_pylist()) - seen_urls:
            is_first_line[urls.index(url).as_py()] = True
            seen_urls.add(url)
        lines = pc.binary_join_element_wise(
            pc.if_else(is_first_line, _BYTE_ORDER_MARK, b""), batch["line"], b""
        )
        yield batch.drop_columns("line").append_column("line", lines)


def _check_no_hidden_files(spark: SparkSession, path: str) -> None:
    """Raise on hidden entries, which Spark silently skips. Folders matched by `path` itself are read under any name."""
    entries = list_entries(spark, path)
    hidden = [
        entry
        for entry in entries
        if is_hidden(entry.rpartition("/")[2])
        and not _METADATA_PATH_PATTERN.search(entry)
    ]
    if hidden:
        raise HiddenInputError(
            f"Spark cannot read names that start with _ or a dot; rename {', '.join(sorted(hidden))}"
        )


def _percent_decode_sql(expr: str) -> str:
    return f"url_decode(replace({expr}, '+', '%2B'))"


def _file_path_sql(
    spark: SparkSession, folder: str, url_column: str = "_metadata.file_path"
) -> str:
    """Build SQL for a row's file path relative to `folder`, or its original path if the file was restored."""
    relative_path = f"substr({url_column}, {len(Folder(spark, folder).url()) + 2})"
    partition_value = (
        f"substr(substring_index({relative_path}, '/', 1), length('file_path=') + 1)"
    )
    original_path = _percent_decode_sql(
        _percent_decode_sql(f"replace({partition_value}, '__HIVE_DEFAULT_PARTITION__')")
    )
    return f"if(startswith({relative_path}, 'file_path='), {original_path}, {_percent_decode_sql(relative_path)}) AS file_path"
