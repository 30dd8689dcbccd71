"""File and folder operations on any Hadoop file system: local, HDFS or an object store."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

# Folders created by this process. Only these are ever deleted.
_owned_folders: set[str] = set()


class FileSystemClient:
    """Client for the Hadoop file systems available to a Spark session."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._systems = {}

    def _open(self, path: str):
        hadoop_path = self._path(path)
        cache_key = urlsplit(path)[:2]
        if cache_key not in self._systems:
            self._systems[cache_key] = hadoop_path.getFileSystem(self._settings)
        return self._systems[cache_key], hadoop_path

    def _paths(self, statuses) -> list[str]:
        """Return the paths in a listing, fetched as a single string to avoid several JVM calls per entry."""
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def uri(self, path: str) -> str:
        """Return the full URI, including scheme and authority, for non-Spark readers."""
        fs, hadoop_path = self._open(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, in the same form that listings use."""
        fs, hadoop_path = self._open(path)
        return fs.makeQualified(hadoop_path).toString()

    def file_size(self, path: str) -> int:
        """Return a file's size in bytes, or 0 if the path is a folder or does not exist."""
        fs, hadoop_path = self._open(path)
        return fs.getFileStatus(hadoop_path).getLen() if fs.isFile(hadoop_path) else 0

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
        fs, hadoop_path = self._open(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            path.rpartition("/")[2] for path in self._paths(fs.listStatus(hadoop_path))
        )

    def matching(self, folder: str, pattern: str) -> list[str]:
        """Return the paths under a folder that match a glob pattern."""
        return self._paths(self._glob(folder, pattern))

    def count_matching(self, folder: str, pattern: str) -> int:
        return len(self._glob(folder, pattern))

    def _glob(self, folder: str, pattern: str):
        fs, hadoop_path = self._open(
            re.sub(r"[][{}*?\\]", r"\\\g<0>", folder) + f"/{pattern}"
        )
        return fs.globStatus(hadoop_path) or ()

    def total_size(self, folder: str) -> int:
        """Return the total size in bytes of all files in a folder and its subfolders."""
        fs, hadoop_path = self._open(folder)
        return fs.getContentSummary(hadoop_path).getLength()

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder to a path that does not exist yet."""
        fs, hadoop_path = self._open(target)
        fs.mkdirs(hadoop_path.getParent())
        if fs.exists(hadoop_path) or not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"Could not move {source} to {target}")
        if source.rpartition("/")[0] in _owned_folders:
            _owned_folders.add(target)

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._open(path)
        fs.mkdirs(hadoop_path)

    def write_new_text(self, path: str, text: str) -> None:
        self.write_new_bytes(path, text.encode())

    def write_new_bytes(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        fs, hadoop_path = self._open(path)
        temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}")
        with closing(fs.create(temp_path)) as stream:
            stream.write(content)
        fs.rename(temp_path, hadoop_path)

    def write_new_table(self, path: str, table: pa.Table) -> None:
        pq.write_table(table, buffer := pa.BufferOutputStream())
        self.write_new_bytes(path, buffer.getvalue().to_pybytes())

    def read_text(self, path: str) -> str:
        return self._read_bytes(path).decode()

    def read_table(self, path: str) -> pa.Table:
        return pq.ParquetFile(pa.BufferReader(self._read_bytes(path))).read()

    def _read_bytes(self, path: str) -> bytes:
        fs, hadoop_path = self._open(path)
        with closing(fs.open(hadoop_path)) as stream:
            return stream.readAllBytes()

    def write_next(self, folder: str, content: Any) -> None:
        """Add a version to a folder of numbered JSON files."""
        self.write_new_text(
            f"{folder}/{self.count_matching(folder, '*.json') + 1:06}.json",
            json.dumps(content),
        )

    def read_latest(self, folder: str) -> Any:
        """Return the latest version written by ``write_next``, or None if there is none."""
        versions = self.matching(folder, "*.json")
        return json.loads(self.read_text(max(versions))) if versions else None

    @contextmanager
    def working_folder(self, parent: str) -> Iterator[str]:
        """Yield a new working folder under ``parent``. It is deleted on success and kept on failure."""
        path = self.qualified(f"{parent}/{uuid.uuid4().hex}")
        self.make_folder(path)
        _owned_folders.add(path)
        yield path
        self.remove_own(path)

    def remove_own(self, folder: str) -> int:
        """Delete a working folder created by this process, or a folder moved out of one, and return the bytes freed.

        For any other path, do nothing and return 0.
        """
        if folder not in _owned_folders:
            return 0
        size, (fs, hadoop_path) = self.total_size(folder), self._open(folder)
        fs.delete(hadoop_path, True)
        _owned_folders.discard(folder)
        return size
