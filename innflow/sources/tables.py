"""Warehouse tables: plain Parquet directories, written with Spark's append and overwrite modes."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from innflow.folders import (
    HadoopDirectory,
    CheckpointLog,
    partition_dir_name,
    partition_value,
    safe_name,
)
from innflow.functions.columns import named, quote_identifier
from innflow.sources.evolution import make_nullable, merge_schemas
from innflow.sources.keyed import KeyedTable
from innflow.sources.layers import Rewrite

_CATALOG_PREFIX = "catalog:"

# Spark reads thousands of rows per batch regardless of size, but never across row groups.
# The writer must check the row group size often, since small rows may be followed by large ones.
_LARGE_ROW_OPTIONS = {
    "parquet.block.size": 2 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 8,
    # Statistics would keep each row group's min and max values in memory until the file is closed.
    "parquet.column.statistics.enabled": False,
}


class MissingTable(LookupError):
    """An input table does not exist."""


class InputTables:
    """The input tables, read by name: ``inputs["guests"]``.

    ``location`` is a directory of ``<name>.parquet`` datasets, or ``catalog:<database>``.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._location = str(location).rstrip("/")
        self._scans: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._scans:
            self._scans[name] = self._scan(name)
        return self._scans[name]

    def _scan(self, name: str) -> DataFrame:
        if self._location.startswith(_CATALOG_PREFIX):
            qualified_name = f"{self._location.removeprefix(_CATALOG_PREFIX)}.{quote_identifier(name)}"
            if self.spark.catalog.tableExists(qualified_name):
                return self.spark.table(qualified_name)
        elif HadoopDirectory(self.spark, self._location).exists(
            file_name := f"{safe_name(name)}.parquet"
        ):
            return self.spark.read.parquet(f"{self._location}/{file_name}")
        raise MissingTable(f"no table {name!r} in {self._location}")


class Databases:
    """Input tables grouped by database: ``databases["db_crm"]["guests"]``.

    ``location`` is a directory with one subdirectory per database, or ``catalog:`` for Spark's
    catalog.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = str(location).rstrip("/")

    def __getitem__(self, name: str) -> InputTables:
        if self._location.startswith(_CATALOG_PREFIX):
            return InputTables(self._spark, _CATALOG_PREFIX + quote_identifier(name))
        return InputTables(self._spark, f"{self._location}/{safe_name(name)}")


class Table:
    """A Parquet directory that any Spark job can read, with its schema stored in a sidecar log.

    The stored schema supports reading an empty table and adding columns without scanning every
    file footer. It also marks the directory as a table: a non-empty directory without one is never
    written to. In string partition columns, null and ``''`` both read back as ``''``.

    Writes do not repartition. Use ``repartition_for_write`` first when writing many partitions.
    Set ``large_rows`` for data such as whole documents, to write and read it in small row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        large_rows: bool = False,
    ):
        self.spark = spark
        self.partition_by = tuple(partition_by)
        self._options = _LARGE_ROW_OPTIONS if large_rows else {}
        self._folder = HadoopDirectory(spark, path)
        self.path = self._folder.path
        self._schemas = CheckpointLog(spark, f"{self.path}.schema")

    def schema(self) -> StructType | None:
        schema_json = self._schemas.last()
        return StructType.fromJson(schema_json) if schema_json else None

    def exists(self) -> bool:
        return len(self._schemas) > 0

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        if self.exists():
            return
        if self._folder.entries():
            raise FileExistsError(f"{self.path} holds files but is not a table")
        self._folder.create()
        self._schemas.append(make_nullable(schema).jsonValue())

    def read(self) -> DataFrame:
        return self._scan([self.path])

    def read_partitions(
        self, partitions: Collection[Mapping[str, object]]
    ) -> DataFrame:
        """Read partitions by their leading partition column values, without listing any others."""
        partition_dirs = [self._partition_folder(spec) for spec in partitions]
        return self._scan(
            [
                f"{self.path}/{name}"
                for name in partition_dirs
                if self._folder.exists(name)
            ]
        )

    def read_partition(self, **partition_spec: object) -> DataFrame:
        return self.read_partitions([partition_spec])

    def has_partition(self, **partition_spec: object) -> bool:
        """Return whether ``write_partition`` has completed for this partition."""
        return self._folder.exists(f"{self._partition_folder(partition_spec)}/_SUCCESS")

    def partition_values(self, **partition_spec: object) -> list[str]:
        """List the values, as strings, of the next partition column under ``partition_spec``."""
        return list(
            map(
                partition_value,
                self._folder.entries(self._partition_folder(partition_spec)),
            )
        )

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name and adding new columns to the table schema.

        An empty DataFrame is skipped: it writes no file and adds no column to an existing table.
        """
        self.create(df.schema)
        stored_schema = self.schema()
        merged_schema = merge_schemas(stored_schema, df.schema)
        # An empty partitioned write creates no files, so the extra isEmpty() job can be skipped.
        if (merged_schema != stored_schema or not self.partition_by) and df.isEmpty():
            return
        self._note(merged_schema)
        self._writer(df).mode("append").parquet(self.path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's data and schema. Intended for tables with few or no partitions."""
        self.create(df.schema)
        if len(self.partition_by) == 1 and (partition_dirs := self._folder.entries()):
            previous_files = {
                name: self._folder.entries(name) for name in partition_dirs
            }
            self._swap_partitions(df)
            for name, files in previous_files.items():
                if self._folder.entries(name) == files:
                    self._overwrite(self._no_rows(df.schema), 1, name)
        else:
            writer = self._writer(df).option("partitionOverwriteMode", "static")
            writer.mode("overwrite").parquet(self.path)
        self._note(make_nullable(df.schema))

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged."""
        self._admit(df.schema)
        self._swap_partitions(df)

    def write_partition(self, df: DataFrame, **partition_spec: object) -> None:
        """Add the given leading partition column values to ``df`` and overwrite that partition.

        The write is idempotent, so it suits steps that may rerun, such as a day or a micro-batch.
        """
        partition_df = df.withColumns(
            {name: F.lit(value) for name, value in partition_spec.items()}
        )
        self._admit(partition_df.schema)
        self._overwrite(
            partition_df, len(partition_spec), self._partition_folder(partition_spec)
        )

    def _no_rows(self, schema: StructType) -> DataFrame:
        null_columns = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        )
        return self.spark.range(0).select(*null_columns).limit(0)

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = self.schema()
        if schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        if not paths:
            return self._no_rows(schema)
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df.select(
            *(
                (
                    F.coalesce(named(field.name), F.lit("")).alias(field.name)
                    if field.name in self.partition_by
                    and field.dataType == StringType()
                    else named(field.name)
                )
                for field in schema
            )
        )

    def _writer(self, df: DataFrame, depth: int = 0) -> DataFrameWriter:
        """Return a writer for a directory ``depth`` partition levels below the table root."""
        writer = df.drop(*self.partition_by[:depth]).write.partitionBy(
            *self.partition_by[depth:]
        )
        writer = writer.options(**self._options)
        return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")

    def _swap_partitions(self, df: DataFrame) -> None:
        """Overwrite partitions dynamically, leaving those with no new rows unchanged.

        Spark commits the new files only after all input has been read.
        """
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)

    def _overwrite(self, df: DataFrame, depth: int, partition_dir: str) -> None:
        writer = self._writer(df, depth).option("partitionOverwriteMode", "static")
        writer.mode("overwrite").parquet(f"{self.path}/{partition_dir}")

    def _admit(self, schema: StructType) -> None:
        self.create(schema)
        self._note(merge_schemas(self.schema(), schema))

    def _note(self, schema: StructType) -> None:
        if schema != self.schema():
            self._schemas.append(schema.jsonValue())

    def _partition_folder(self, partition_spec: Mapping[str, object]) -> str:
        leading_columns = self.partition_by[: len(partition_spec)]
        if set(partition_spec) != set(leading_columns):
            raise ValueError(
                f"{list(partition_spec)} are not the leading columns of {self.partition_by}"
            )
        return "/".join(
            partition_dir_name(name, partition_spec[name]) for name in leading_columns
        )


class Warehouse:
    """The root directory in which jobs store their tables and checkpoints."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def path(self, *names: str) -> str:
        if not all(names):
            raise ValueError(f"empty name in {names}")
        return "/".join([self.root, *map(safe_name, names)])

    def table(
        self, *names: str, partition_by: Sequence[str] = (), large_rows: bool = False
    ) -> Table:
        return Table(self.spark, self.path(*names), partition_by, large_rows)

    def keyed_table(
        self, *names: str, keys: Sequence[str], combine: Rewrite | None = None
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(*names), keys, combine)

    def journal(self, name: str) -> CheckpointLog:
        return CheckpointLog(self.spark, self.path("journals", name))
