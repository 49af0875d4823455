"""Readers for landed files, stored either in a directory or as rows of a table.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, and they list a
whole tree in one process. Reconciliation needs every file, so executors list and read them here.
"""

import io
import itertools
import os
import posixpath
from collections.abc import Iterator
from functools import cached_property, partial
from typing import Protocol
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from innflow.folders import HadoopDirectory
from innflow.functions.columns import zero_if_null
from innflow.functions.lines import line_count
from innflow.operators.sizing import broadcast_if_small
from innflow.schemas import BIGINT, BOOLEAN, TIMESTAMP, STRING, struct
from innflow.sources.tables import Table
from innflow.tasks import Record, map_records, repartition_for_parallelism
from innflow.workspace import new_scratch_path, materialize_as_parquet

SPLIT_BYTES = 16 << 20
BYTES_PER_TASK = 1 << 30

_LOOKUP_BATCH_SIZE = 1_000

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_FILE_FIELDS = {"object_key": STRING, "size_bytes": BIGINT, "last_modified": TIMESTAMP}
_SPLIT_KEYS = ["object_key", "piece_offset"]


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a ``HadoopDirectory.uri`` to an Arrow filesystem and path for use on executors."""
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
    )


class Landing(Protocol):
    """A set of landed text files, each identified by its ``object_key``."""

    def listing(self) -> DataFrame:
        """Return each file's key, ``size_bytes`` and ``last_modified`` without reading it."""

    def inventory(self) -> DataFrame:
        """Return ``listing`` with each file's ``linecount``."""

    def texts(self, selected_files: DataFrame | None = None) -> DataFrame:
        """Return ``listing`` with each file's content, in one or more line-aligned splits.

        Each split has its ``file_text``, ``piece_offset`` and ``lines_before`` (the number of
        preceding lines in the file). If ``selected_files`` is given, only files with a matching
        ``object_key`` are read, and its columns are included in the result.
        """


def estimate_task_count(files: DataFrame) -> int:
    """Return a task count that uses every core and bounds the bytes read per task."""
    total_bytes = files.agg(F.sum("size_bytes")).first()[0] or 0
    return max(
        files.sparkSession.sparkContext.defaultParallelism,
        total_bytes // BYTES_PER_TASK,
    )


def _filter_files(files: DataFrame, selected_files: DataFrame | None) -> DataFrame:
    return (
        files
        if selected_files is None
        else files.join(broadcast_if_small(selected_files), "object_key")
    )


class LandedTable:
    """Landed files stored as table rows, with their content in ``file_text``."""

    def __init__(self, files: DataFrame):
        self._files = files.select(*_FILE_FIELDS, "file_text")

    def listing(self) -> DataFrame:
        return self._files.select(*_FILE_FIELDS)

    def inventory(self) -> DataFrame:
        return self._files.select(
            *_FILE_FIELDS, line_count(F.col("file_text")).alias("linecount")
        )

    def texts(self, selected_files: DataFrame | None = None) -> DataFrame:
        zero_offsets = dict.fromkeys(
            ["piece_offset", "lines_before"], F.lit(0).cast("bigint")
        )
        return _filter_files(self._files, selected_files).withColumns(zero_offsets)


def _get_file_metadata(entry: fs.FileInfo) -> Record:
    is_folder = entry.type == fs.FileType.Directory
    return {
        "size_bytes": entry.size,
        "last_modified": entry.mtime,
        "is_folder": is_folder,
    }


def _list_entries(
    filesystem: fs.FileSystem, directory: str
) -> Iterator[tuple[str, Record]]:
    """Yield the name and metadata of each directory entry.

    Local listings are streamed and omit size and modification time. For other filesystems, Arrow
    can only return the whole listing at once.
    """
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(directory) as entries:
            yield from (
                (entry.name, {"is_folder": entry.is_dir()}) for entry in entries
            )
    else:
        file_infos = filesystem.get_file_info(fs.FileSelector(directory))
        yield from (
            (entry.base_name, _get_file_metadata(entry)) for entry in file_infos
        )


def _list_folders(uri: str, folders: Iterator[Record]) -> Iterator[Record]:
    filesystem, root = resolve_filesystem(uri)
    for folder in folders:
        path = posixpath.join(root, folder["object_key"]).rstrip("/")
        for name, metadata in _list_entries(filesystem, path):
            yield {"object_key": posixpath.join(folder["object_key"], name), **metadata}


def _look_up(uri: str, files: Iterator[Record]) -> Iterator[Record]:
    """Fetch missing file sizes and modification times, dropping files that no longer exist."""
    filesystem, root = resolve_filesystem(uri)
    for batch in itertools.batched(files, _LOOKUP_BATCH_SIZE):
        yield from (file for file in batch if file["size_bytes"] is not None)
        keys = [file["object_key"] for file in batch if file["size_bytes"] is None]
        entries = filesystem.get_file_info([f"{root}/{key}" for key in keys])
        for key, entry in zip(keys, entries, strict=True):
            if entry.is_file:
                yield {"object_key": key, **_get_file_metadata(entry)}


def _read_splits(
    uri: str, span: int, pieces: Iterator[Record]
) -> Iterator[tuple[Record, bytes]]:
    """Yield each split with the complete lines that start within ``span`` bytes of its offset."""
    filesystem, root = resolve_filesystem(uri)
    for split in pieces:
        start = split["piece_offset"]
        with io.BufferedReader(
            filesystem.open_input_file(f"{root}/{split['object_key']}")
        ) as file:
            if start:
                file.seek(start - 1)
                file.readline()
            content = file.read(
                max(min(start + span, split["size_bytes"]) - file.tell(), 0)
            )
            if content and not content.endswith(b"\n"):
                content += file.readline()
        yield split, content


def _count_lines(uri: str, span: int, pieces: Iterator[Record]) -> Iterator[Record]:
    for split, content in _read_splits(uri, span, pieces):
        has_unterminated_line = bool(content) and not content.endswith(b"\n")
        yield split | {"linecount": content.count(b"\n") + has_unterminated_line}


def _decode_splits(uri: str, span: int, pieces: Iterator[Record]) -> Iterator[Record]:
    for split, content in _read_splits(uri, span, pieces):
        yield split | {"file_text": content.decode(errors="replace")}


def _decode_whole_files(uri: str, files: Iterator[Record]) -> Iterator[Record]:
    filesystem, root = resolve_filesystem(uri)
    for file in files:
        with filesystem.open_input_file(f"{root}/{file['object_key']}") as stream:
            try:
                text = stream.read().decode()
            except UnicodeDecodeError:
                text = None
        yield file | {"file_text": text}


class LandingFolder:
    """Landed files under a directory, listed recursively. Large files are split across tasks."""

    def __init__(self, spark: SparkSession, root: str, piece_bytes: int = SPLIT_BYTES):
        self._spark = spark
        self._uri = HadoopDirectory(spark, root).required().uri
        self._piece_bytes = piece_bytes

    @cached_property
    def _files(self) -> DataFrame:
        """Traverse the tree breadth-first, listing the directories of each level in parallel.

        Each level is written as Parquet so that Spark has accurate size statistics. A checkpoint
        would inherit the size estimate of the single seed row and could trigger a broadcast join.
        """
        list_fn = partial(_list_folders, self._uri)
        schema = struct(**_FILE_FIELDS, is_folder=BOOLEAN)
        listing_table = Table(
            self._spark,
            new_scratch_path(self._spark, "listing"),
            partition_by=["depth"],
        )
        folders = self._spark.range(1, numPartitions=1).select(
            F.lit("").alias("object_key")
        )
        for depth in itertools.count():
            listing_table.write_partition(
                map_records(folders, list_fn, schema), depth=depth
            )
            subfolders = (
                listing_table.read_partition(depth=depth)
                .filter("is_folder")
                .select("object_key")
            )
            if subfolders.isEmpty():
                break
            folders = repartition_for_parallelism(subfolders, "object_key")
        files = repartition_for_parallelism(
            listing_table.read().filter(~F.col("is_folder")).select(*_FILE_FIELDS),
            "object_key",
        )
        return materialize_as_parquet(
            map_records(files, partial(_look_up, self._uri), struct(**_FILE_FIELDS)),
            "files",
        )

    def _pieces(self, files: DataFrame) -> DataFrame:
        last_byte = F.greatest(F.col("size_bytes") - 1, F.lit(0))
        offsets = F.sequence(F.lit(0), last_byte, F.lit(self._piece_bytes))
        return files.withColumn("piece_offset", F.explode(offsets))

    def _counted_pieces(self, files: DataFrame, num_tasks: int) -> DataFrame:
        splits = repartition_for_parallelism(
            self._pieces(files), *_SPLIT_KEYS, tasks=num_tasks
        )
        schema = struct(**_FILE_FIELDS, piece_offset=BIGINT, linecount=BIGINT)
        return map_records(
            splits, partial(_count_lines, self._uri, self._piece_bytes), schema
        )

    def listing(self) -> DataFrame:
        return self._files

    def inventory(self) -> DataFrame:
        split_line_counts = self._counted_pieces(
            self._files, estimate_task_count(self._files)
        )
        return split_line_counts.groupBy(*_FILE_FIELDS).agg(
            F.sum("linecount").alias("linecount")
        )

    def texts(self, selected_files: DataFrame | None = None) -> DataFrame:
        files = _filter_files(self._files, selected_files)
        num_tasks = estimate_task_count(files)
        # Only files with multiple splits are read twice; the first pass counts lines per split.
        large_files = (
            files.filter(F.col("size_bytes") > self._piece_bytes)
            .select(*_FILE_FIELDS)
            .distinct()
        )
        running_total = F.sum("linecount").over(
            Window.partitionBy("object_key").orderBy("piece_offset")
        )
        line_offsets = self._counted_pieces(large_files, num_tasks).select(
            *_SPLIT_KEYS, (running_total - F.col("linecount")).alias("lines_before")
        )
        splits = self._pieces(files).join(line_offsets, _SPLIT_KEYS, "left")
        splits = repartition_for_parallelism(
            splits.withColumns(zero_if_null("lines_before")),
            *_SPLIT_KEYS,
            tasks=num_tasks,
        )
        schema = StructType([*splits.schema, StructField("file_text", STRING)])
        return map_records(
            splits, partial(_decode_splits, self._uri, self._piece_bytes), schema
        )

    def documents(self) -> DataFrame:
        """Return each file's key and full ``file_text``, which is null for invalid UTF-8."""
        keys = repartition_for_parallelism(
            self._files.select("object_key"),
            "object_key",
            tasks=estimate_task_count(self._files),
        )
        schema = struct(object_key=STRING, file_text=STRING)
        return map_records(keys, partial(_decode_whole_files, self._uri), schema)
