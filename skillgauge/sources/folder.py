"""A whole landing folder, listed and read by Spark's tasks.

Spark's own file readers list all files in the driver and give each task a few dozen of them,
which takes longer than reading when a folder holds many small files. Here each task lists whole
landing days, and the files found are then dealt out evenly and read through pyarrow's file systems.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgauge.sources.skipped import open_file_system

FILES_PER_TASK = 20_000
BYTES_PER_TASK = 64_000_000
BATCH_BYTES = 16_000_000
LARGEST_FILE = 2**31 - 1  # what a binary value can hold


def day_folders(folder: str) -> list[str]:
    """The ``YYYY/MM/DD`` folders below ``folder``, as pyarrow writes them."""
    system, place = open_file_system(folder)
    found = [place.rstrip("/")]
    for name in ("[0-9]{4}", "[0-9]{2}", "[0-9]{2}"):
        below = [info for parent in found for info in system.get_file_info(fs.FileSelector(parent))]
        found = [info.path for info in below if info.type == fs.FileType.Directory and re.fullmatch(name, info.base_name)]
    return found


def list_landing_days(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Every file below the ``archivos`` folders of all days: its ``path`` as if ``folder`` were ``root``,
    its ``place``, ``length``, and the ``checksum`` file that Hadoop left beside it, if any."""

    def files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, top = open_file_system(folder)
        start = len(top.rstrip("/"))
        for day in (day for batch in batches for day in batch["day"]):
            listed = system.get_file_info(fs.FileSelector(f"{day}/archivos", recursive=True, allow_not_found=True))
            sizes = {info.path: info.size or 0 for info in listed if info.is_file}
            beside = ("{}/.{}.crc".format(*path.rsplit("/", 1)) for path in sizes)
            yield pd.DataFrame({
                "path": [root.rstrip("/") + path[start:] for path in sizes],
                "place": list(sizes),
                "length": list(sizes.values()),
                "checksum": [name if system.type_name == "local" and name in sizes else None for name in beside],
            })

    days = spark.createDataFrame([(day,) for day in day_folders(folder)], "day string")
    return days.mapInPandas(files, "path string, place string, length long, checksum string")


def agrees(content: bytes, checksum: bytes) -> bool:
    """Whether a file's content fits its checksum file: a mark, the size of a block and each block's CRC-32."""
    size = int.from_bytes(checksum[4:8])
    if checksum[:4] != b"crc\0" or not size:
        return True
    sums = (zlib.crc32(content[at : at + size]).to_bytes(4) for at in range(0, len(content), size))
    return b"".join(sums) == checksum[8:]


def with_content(files: DataFrame, folder: str) -> DataFrame:
    """Stored rows of :func:`list_landing_days` with their ``content``, and whether each could be ``opened``
    and read to its end. Content is NULL if not."""

    def content_of(system: fs.FileSystem, place: str, length: int, checksum: str | None) -> bytes | None:
        def read(path: str) -> bytes:
            with system.open_input_stream(path) as file:
                return file.read()

        try:
            content = read(place) if length <= LARGEST_FILE else None
            return content if not checksum or content is None or agrees(content, read(checksum)) else None
        except OSError:
            return None

    def contents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, _ = open_file_system(folder)
        columns = ["path", "length", "content", "opened"]
        for batch in batches:
            rows, size = [], 0
            for path, place, length, checksum in batch.itertuples(index=False):
                if rows and size + length > BATCH_BYTES:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, size = [], 0
                content = content_of(system, place, length, checksum)
                rows.append((path, length, content, content is not None))
                size += length
            yield pd.DataFrame(rows, columns=columns)

    number, size = files.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    tasks = max(files.sparkSession.sparkContext.defaultParallelism, number // FILES_PER_TASK, size // BYTES_PER_TASK)
    dealt = files.select("path", "place", "length", "checksum").repartition(tasks)
    return dealt.mapInPandas(contents, "path string, length long, content binary, opened boolean")
