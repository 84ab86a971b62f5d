"""Landing files that Spark's own file readers leave out: empty ones and hidden ones.

Spark takes names that start with '_' or '.' for its own working files. In a landing zone they
are files like any other. This data source lists and reads just those, in batch and as a
stream, through pyarrow's file systems.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from skillgauge.functions.paths import MEDIA_EXTENSIONS
from skillgauge.schemas import LANDING

SOURCE = "skipped_files"
PARTITION_BYTES = 64_000_000


@dataclass
class Files(InputPartition):
    """Files read by one task: path as pyarrow and as the landing root writes it, time, length."""

    listed: list[tuple[str, str, dt.datetime, int]]


def is_hidden(path: str) -> bool:
    """Whether Spark passes over a path (relative to the folder it reads) because of a name in it."""
    return any(
        name.startswith(".")
        or name.endswith("._COPYING_")
        or (name.startswith("_") and "=" not in name and not name.startswith(("_metadata", "_common_metadata")))
        for name in path.split("/")
    )


def open_file_system(root: str) -> tuple[fs.FileSystem, str]:
    """pyarrow's file system of a folder, and the folder's path in it."""
    uri = re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "file:///", root))
    return fs.FileSystem.from_uri(uri if ":/" in uri else f"file://{uri}")


class SkippedFiles:
    """Listing and reading below one folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def list(self) -> list[tuple[str, str, dt.datetime, int]]:
        system, folder = open_file_system(self.root)
        listed = []
        for info in system.get_file_info(fs.FileSelector(folder, recursive=True, allow_not_found=True)):
            below = info.path[len(folder.rstrip("/")) :]
            if info.is_file and (not info.size or is_hidden(below[1:])):
                listed.append((info.path, self.root + below, info.mtime, info.size or 0))
        return sorted(listed)

    def partitions(self, listed: list[tuple[str, str, dt.datetime, int]]) -> list[Files]:
        parts, size = [Files([])], 0
        for file in listed:
            if parts[-1].listed and size + file[3] > PARTITION_BYTES:
                parts.append(Files([]))
                size = 0
            parts[-1].listed.append(file)
            size += file[3]
        return parts

    def read(self, partition: Files) -> Iterator[tuple]:
        """Rows as ``binaryFile`` gives them. Media files stay closed, and a file that cannot be read
        comes without content, so that ingest sets it aside."""
        system, _ = open_file_system(self.root)
        for path, written, time, length in partition.listed:
            content = None
            if not written.lower().endswith(tuple(f".{extension}" for extension in MEDIA_EXTENSIONS)):
                try:
                    with system.open_input_stream(path) as file:
                        content = file.read()
                except OSError:
                    pass
            yield written, time, length, content


class SkippedFilesReader(SkippedFiles, DataSourceReader):
    def partitions(self) -> list[Files]:
        return super().partitions(self.list())


class SkippedFilesStream(SkippedFiles, DataSourceStreamReader):
    """A batch holds the files changed since the last one."""

    def initialOffset(self) -> dict:
        return {"changed": 0}

    def latestOffset(self) -> dict:
        return {"changed": max((_microseconds(time) for _, _, time, _ in self.list()), default=0)}

    def partitions(self, start: dict, end: dict) -> list[Files]:
        new = [file for file in self.list() if start["changed"] < _microseconds(file[2]) <= end["changed"]]
        return super().partitions(new)


def _microseconds(time: dt.datetime) -> int:
    return (time - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


class SkippedFilesSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return SOURCE

    def schema(self):
        return LANDING

    def reader(self, schema) -> DataSourceReader:
        return SkippedFilesReader(self.options["path"])

    def streamReader(self, schema) -> DataSourceStreamReader:
        return SkippedFilesStream(self.options["path"])


def register(spark: SparkSession) -> None:
    spark.dataSource.register(SkippedFilesSource)
