"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

_CONCURRENT_READS = 16


class FileEntry(NamedTuple):
    """File metadata from a directory listing; ``modified`` is in Unix milliseconds."""

    path: str
    modified: int
    length: int

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]


def join_path(base_path: str, *parts: str) -> str:
    """Append path components to a local path or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using the session's config."""
    jpath = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return jpath.getFileSystem(hadoop_conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, jpath = hadoop_path(spark, path)
    return filesystem.exists(jpath)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    filesystem, jpath = hadoop_path(spark, path)
    return filesystem.isFile(jpath)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    filesystem, jpath = hadoop_path(spark, path)
    return filesystem.getContentSummary(jpath).getLength()


def list_files(spark: SparkSession, path: str) -> Iterator[FileEntry]:
    """Recursively list files under ``path``, including empty and hidden ones that Spark skips."""
    filesystem, jpath = hadoop_path(spark, path)
    pending_dirs = [jpath]
    while pending_dirs:
        for status in filesystem.listStatus(pending_dirs.pop()):
            child = status.getPath()
            if status.isDirectory():
                pending_dirs.append(child)
            else:
                yield FileEntry(
                    child.toString(), status.getModificationTime(), status.getLen()
                )


def copy_file(spark: SparkSession, source_path: str, target_path: str) -> FileEntry:
    """Copy a small file to a path that does not exist yet."""
    source = hadoop_path(spark, source_path)
    target = hadoop_path(spark, target_path)
    hadoop_conf = source[0].getConf()
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *source, *target, False, False, hadoop_conf
    )
    return next(list_files(spark, target_path))


def first_lines(spark: SparkSession, uris: list[str]) -> dict[str, str]:
    """Return the first non-blank line of each file, keyed by path.

    Blank files are omitted. All URIs must be on the same file system.
    """
    if not uris:
        return {}
    filesystem = hadoop_path(spark, uris[0])[0]
    jvm = spark._jvm
    io = spark._jvm.java.io

    def read_first_line(uri: str) -> tuple[str, str | None]:
        jpath = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        reader = io.BufferedReader(
            io.InputStreamReader(filesystem.open(jpath), "UTF-8")
        )
        with closing(reader):
            return jpath.toString(), next(
                filter(str.strip, iter(reader.readLine, None)), None
            )

    with ThreadPoolExecutor(_CONCURRENT_READS) as pool:
        return {path: line for path, line in pool.map(read_first_line, uris) if line}


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    filesystem, jpath = hadoop_path(spark, directory)
    if not filesystem.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(jpath))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, jpath = hadoop_path(spark, path)
    stream = filesystem.open(jpath)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
    filesystem, jpath = hadoop_path(spark, path)
    temp_jpath = jpath.suffix(f".{uuid4().hex}.draft")
    stream = filesystem.create(temp_jpath, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if filesystem.exists(jpath) or not filesystem.rename(temp_jpath, jpath):
        raise FileExistsError(f"{path} already exists")
