"""Directory operations on any Hadoop-compatible file system: HDFS, object stores or local disk."""

import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_MAX_CONCURRENT_FILES = 64


class Folder:
    """A directory on cluster storage. Used only for metadata and small marker files, never table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._hadoop_path(self._location, name)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def child(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def create(self) -> None:
        self._system.mkdirs(self._location)

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator["Folder"]:
        """Create a temporary subdirectory that is deleted when the context exits."""
        child = ManagedFolder(self._spark, f"{self.path}/{prefix}-{uuid.uuid4().hex}")
        try:
            yield child
        finally:
            child.remove()

    def names(self) -> list[str]:
        """Return the sorted names of the entries visible to Spark's readers."""
        statuses = self._system.listStatus(self._location) if self.exists() else None
        names = (
            path.rpartition("/")[2] for path in _status_paths(self._spark, statuses)
        )
        return sorted(name for name in names if not is_hidden(name))

    def size(self) -> int:
        return self._system.getContentSummary(self._location).getLength()

    def absolute_path(self) -> str:
        return self._system.makeQualified(self._location).toString()

    def url(self) -> str:
        """Return the absolute path in the URI format used by Spark's file metadata."""
        return self._hadoop_path(self.absolute_path()).toUri().toString().rstrip("/")

    def move_files_to(self, destination: str) -> None:
        def move(name: str) -> None:
            if not self._system.rename(
                self._child(name), self._hadoop_path(destination, name)
            ):
                raise OSError(
                    f"could not move {name} from {self.path} to {destination}"
                )

        _map_files_concurrently(move, self.names())

    def stamp_in_name_order(self) -> None:
        """Set increasing modification times so that a file stream source reads the files in name order."""
        now_ms = time.time_ns() // 1_000_000
        for offset, name in enumerate(self.names()):
            self._system.setTimes(self._child(name), now_ms + offset, -1)

    def write_text(self, name: str, text: str) -> None:
        with closing(self._system.create(self._child(name))) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str | None:
        if not self.has(name):
            return None
        with closing(self._system.open(self._child(name))) as stream:
            return stream.readAllBytes().decode()

    def write_number(self, name: str, number: int) -> None:
        with closing(self._system.create(self._child(name))) as stream:
            stream.writeLong(number)

    def read_number(self, name: str) -> int | None:
        """Return the value stored by `write_number`, or None if the file is missing or empty (an interrupted write)."""
        if (
            not self.has(name)
            or self._system.getFileStatus(self._child(name)).getLen() == 0
        ):
            return None
        with closing(self._system.open(self._child(name))) as stream:
            return stream.readLong()


class ManagedFolder(Folder):
    """A directory created and owned by this object. It is the only kind of `Folder` that can be deleted."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.create()

    def remove(self) -> None:
        self._system.delete(self._location, True)


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or directory with this name."""
    return name.startswith(".") or name.startswith("_") and "=" not in name


def list_entries(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield files matching a Hadoop glob and all entries under matching directories, without entering hidden subdirectories."""
    fs = (glob_root := Folder(spark, pattern))._system
    pending = [(fs.globStatus(glob_root._location), True)]
    while pending:
        statuses, is_glob_match = pending.pop()
        for index, path in enumerate(_status_paths(spark, statuses)):
            status = statuses[index]
            is_dir = status.isDirectory()
            if is_dir and (is_glob_match or not is_hidden(path.rpartition("/")[2])):
                pending.append((fs.listStatus(status.getPath()), False))
            if not (is_dir and is_glob_match):
                yield path


def read_first_bytes(
    spark: SparkSession, urls: Sequence[str], num_bytes: int
) -> list[bytes]:
    """Read the first `num_bytes` of each file, decompressing it if needed."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_path = _hadoop_class(spark, "fs.Path")
    uri = spark._jvm.java.net.URI
    codec_factory = _hadoop_class(spark, "io.compress.CompressionCodecFactory")(
        hadoop_conf
    )

    def read(url: str) -> bytes:
        path = hadoop_path(uri(url))
        stream = path.getFileSystem(hadoop_conf).open(path)
        codec = codec_factory.getCodec(path)
        with closing(codec.createInputStream(stream) if codec else stream) as content:
            return content.readNBytes(num_bytes)

    return _map_files_concurrently(read, urls)


def _map_files_concurrently(
    func: Callable[[str], object], files: Sequence[str]
) -> list:
    """Apply `func` to each file, using a thread pool for large batches because the calls are I/O-bound."""
    if len(files) <= _MAX_CONCURRENT_FILES:
        return list(map(func, files))
    with ThreadPoolExecutor(min(_MAX_CONCURRENT_FILES, len(files) // 16)) as pool:
        return list(pool.map(func, files))


def _hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


def _status_paths(spark: SparkSession, statuses) -> list[str]:
    """Return the paths of `statuses`, fetched from the JVM in one call rather than one per path."""
    if not statuses:
        return []
    paths = _hadoop_class(spark, "fs.FileUtil").stat2Paths(statuses)
    return (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )
