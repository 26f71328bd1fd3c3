"""Filesystem helpers for any storage the cluster is configured for: local disk, HDFS or an object store."""

from __future__ import annotations

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from pyspark.sql import SparkSession

MAX_CONCURRENT_FILES = 32


class Folder:
    """A thin wrapper around the Hadoop FileSystem API that uses the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._as_path(self.path)
        self._storage = self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def has(self, name: str) -> bool:
        """Return whether this directory contains a file or subdirectory with the given name."""
        return self._storage.exists(self._child(name))

    def is_file(self) -> bool:
        """Return whether the path is a single file."""
        return self._storage.isFile(self._location)

    def mounted_path(self) -> str | None:
        """Return the local filesystem path, or None if the directory is on HDFS or in an object store."""
        uri = self._storage.makeQualified(self._location).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this directory."""
        statuses = (
            self._storage.globStatus(
                self._as_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def has_match(self, pattern: str) -> bool:
        """Return whether any path in this directory matches a glob pattern."""
        return bool(
            self._storage.globStatus(
                self._as_path(f"{escape_glob(self.path)}/{pattern}")
            )
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of a file or subdirectory."""
        return self._storage.getContentSummary(self._child(name)).getLength()

    def create_file(self, name: str, text: str = "") -> None:
        """Create a small file, failing if it exists."""
        with closing(self._storage.create(self._child(name), False)) as stream:
            stream.write(text.encode())

    def read_file(self, name: str) -> str:
        """Return the text of a small file."""
        with closing(self._storage.open(self._child(name))) as stream:
            return stream.readAllBytes().decode()

    def move_in(self, source: str, name: str) -> None:
        """Move ``source`` into this directory as ``name``, failing if the destination exists."""
        self._storage.mkdirs(self._location)
        if self.has(name) or not self._storage.rename(
            self._as_path(source), self._child(name)
        ):
            raise OSError(f"cannot move {source} to {self.path}/{name}")

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory. Use only on directories the caller created during this run."""
        self._storage.delete(self._child(name), True)

    def make_temporary(self, name: str) -> str:
        """Create a new subdirectory that is deleted on application exit, and return its path."""
        if self.has(name) or not self._storage.mkdirs(self._child(name)):
            raise OSError(f"cannot create a new folder {self.path}/{name}")
        self._storage.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    def _child(self, name: str):
        return self._as_path(self._location, name)


def read_first_lines(spark: SparkSession, uris: Sequence[str]) -> dict[str, str]:
    """Return the first non-blank line of each plain or compressed file, keyed by path. Blank files are omitted."""
    java = spark._jvm.java
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    codec_factory = hadoop.io.compress.CompressionCodecFactory(hadoop_conf)
    as_uri = java.net.URI
    as_path = hadoop.fs.Path
    stream_reader = java.io.InputStreamReader
    buffered_reader = java.io.BufferedReader

    def read_first_line(uri: str) -> tuple[str, str | None]:
        path = as_path(as_uri(uri))
        codec = codec_factory.getCodec(path)
        stream = path.getFileSystem(hadoop_conf).open(path)
        with closing(
            buffered_reader(
                stream_reader(
                    codec.createInputStream(stream) if codec else stream, "UTF-8"
                )
            )
        ) as reader:
            return path.toString(), next(
                filter(str.strip, iter(reader.readLine, None)), None
            )

    with ThreadPoolExecutor(MAX_CONCURRENT_FILES) as pool:
        return {path: line for path, line in pool.map(read_first_line, uris) if line}


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)
