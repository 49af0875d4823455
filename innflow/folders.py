"""Path and checkpoint utilities for any file system Spark can write to. Never deletes files."""

import json
import re
import uuid
from bisect import bisect_left
from typing import Any, Self
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Spark's directory name for an empty or null partition value, and the characters it escapes.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]"""


def _percent_encode(pattern: str, text: str) -> str:
    return re.sub(pattern, lambda match: f"%{ord(match[0]):02X}", text)


def safe_name(name: str) -> str:
    """Escape a name from data or config as one non-hidden path segment, preventing traversal."""
    return _percent_encode(r"[^\w\x80-\U0010ffff-]|^_", name)


def partition_dir_name(column: str, value: object) -> str:
    """Return the ``column=value`` directory name that Spark uses for a partition."""
    escaped = (
        _HIVE_DEFAULT_PARTITION
        if value in (None, "")
        else _percent_encode(_PARTITION_ESCAPE_PATTERN, str(value))
    )
    return f"{column}={escaped}"


def partition_value(folder_name: str) -> str:
    """Parse the partition value from a directory name and return it as a string."""
    value = folder_name.partition("=")[2]
    return "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._resolve("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _resolve(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, for use on other nodes."""
        return self._fs.makeQualified(self._resolve("")).toString()

    def create(self) -> None:
        self._fs.mkdirs(self._resolve(""))

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._resolve(name))

    def required(self) -> Self:
        """Return this directory, or raise ``FileNotFoundError`` if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"no folder {self.path}")
        return self

    def entries(self, name: str = "") -> dict[str, int]:
        """Map each non-hidden file and directory directly under ``name`` to its size."""
        statuses = self._fs.listStatus(self._resolve(name)) if self.exists(name) else []
        sizes = {status.getPath().getName(): status.getLen() for status in statuses}
        return {
            entry: size
            for entry, size in sizes.items()
            if not entry.startswith(("_", "."))
        }

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under ``name``."""
        return self._fs.getContentSummary(self._resolve(name)).getLength()

    def read(self, name: str) -> bytes:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_new(self, name: str, content: bytes) -> None:
        """Atomically write a new file. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._resolve(f"_{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._resolve(name)):
            raise FileExistsError(f"another run has written {self.path}/{name}")


class CheckpointLog:
    """A durable, append-only log of small JSON entries that track a job's progress."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = HadoopDirectory(spark, path)

    def _lacks(self, index: int) -> bool:
        return not self._folder.exists(f"{index}.json")

    def __len__(self) -> int:
        """Count entries by exponential search. Indexes are contiguous, so no listing is needed."""
        bound = 1
        while not self._lacks(bound - 1):
            bound *= 2
        return bisect_left(range(bound - 1), True, lo=bound // 2, key=self._lacks)

    def last(self) -> dict[str, Any] | None:
        count = len(self)
        return json.loads(self._folder.read(f"{count - 1}.json")) if count else None

    def append(self, entry: dict[str, Any]) -> None:
        self._folder.write_new(f"{len(self)}.json", json.dumps(entry).encode())
