"""File-based output tables with crash-safe commits, readable by any tool.

A table is a plain directory of files, with ``column=value`` subdirectories if it is partitioned.
Spark's overwrite modes delete the old files before the new ones are complete, so changes are
committed as a *release*::

    _drafts/<release>     staged data, hidden from readers
    _pending/<release>    committed for all its tables by a single rename; data is being moved into place
    _retired/<release>    replaced data, left for the storage retention job

If a run is interrupted during these moves, the next run to open any of the tables for writing
completes them. Each table supports one writer at a time.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, struct, to_json
from pyspark.sql.types import StructType

from edulake.functions.json_values import with_json_field
from edulake.operators.rows import empty_dataframe
from edulake.scratch import new_scratch_folder
from edulake.session import get_job_session
from edulake.storage import Folder, escape_glob

# Stores a table's format, schema and notes. Readers skip it because its name begins with '_'.
_METADATA_FILE = "_table.json"
_MOVES_FILE = "moves.json"

# The values of a table's partition columns, as strings.
Partition = tuple[str | None, ...]
Notes = Mapping[str, object]


@dataclass(frozen=True)
class FileFormat:
    """An output file format and its write options.

    ``json_column`` names a column of JSON text that is written as a nested value, not as a string.
    """

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    json_column: str | None = None

    def with_rows_per_file(self, max_rows: int) -> "FileFormat":
        return replace(
            self,
            write_options={**self.write_options, "maxRecordsPerFile": str(max_rows)},
        )

    def writer(self, df: DataFrame, *partition_by: str) -> DataFrameWriter:
        format_name = self.name
        if self.json_column:
            other_fields = struct(*df.drop(self.json_column, *partition_by).columns)
            json_line = with_json_field(
                to_json(other_fields, self.write_options),
                self.json_column,
                col(self.json_column),
            )
            format_name = "text"
            df = df.select(json_line.alias("value"), *partition_by)
        writer = df.write.format(format_name).options(**self.write_options)
        return writer.partitionBy(*partition_by) if partition_by else writer


PARQUET = FileFormat("parquet")
COMPRESSED_JSON = FileFormat(
    "json",
    {"compression": "gzip", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
)
COMPRESSED_JSON_RECORDS = replace(COMPRESSED_JSON, json_column="record")
PLAIN_TEXT = FileFormat("text")


class Lake:
    """The root directory that jobs publish their tables to.

    If ``folder`` is omitted, the job is a dry run that writes to a new scratch location.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = get_job_session(spark)
        self.folder = str(folder or new_scratch_folder(spark)).rstrip("/")
        self.files = Folder(spark, self.folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, **table_options) -> "Table":
        """Open a :class:`Table` for writing. An existing table keeps its format and partition columns."""
        for release_id in self._pending_for(name):
            self.complete(release_id)
        return Table(self, name, **table_options)

    def read(self, name: str) -> DataFrame:
        if self._pending_for(name):
            raise BlockingIOError(
                f"{name} is being published. Try again, or run its job again if that was stopped."
            )
        return Table(self, name).read()

    def complete(self, release_id: str) -> None:
        """Complete a pending release by applying its remaining file moves."""
        pending_dir = f"_pending/{release_id}"
        for draft_path, name, depth in self._moves_of(release_id):
            self.files.merge(
                f"{pending_dir}/{draft_path}",
                name,
                depth,
                set_aside=f"{pending_dir}/replaced/{draft_path}",
            )
        self.files.move(pending_dir, f"_retired/{release_id}")

    def _moves_of(self, release_id: str) -> list[tuple[str, str, int]]:
        return json.loads(
            self.files.read_text(
                f"_pending/{release_id}/{_MOVES_FILE}", if_missing="[]"
            )
        )

    def _pending_for(self, name: str) -> list[str]:
        release_ids = self.files.names_in("_pending")
        return [
            release_id
            for release_id in release_ids
            if any(table == name for _, table, _ in self._moves_of(release_id))
        ]


class Table:
    """An output table. ``notes`` are small custom metadata values committed together with the data.

    Rows are rebalanced by the partition columns before writing, so small partitions get one file
    and skewed ones are split across tasks. Set ``few_partitions`` to skip that shuffle.
    Free-text partition values must be encoded with ``encode_folder_name`` first.
    """

    def __init__(
        self,
        lake: Lake,
        name: str,
        *,
        partition_by: Sequence[str] = (),
        few_partitions: bool = False,
        file_format: FileFormat = PARQUET,
    ):
        self.lake = lake
        self.name = name
        self.path = lake.path(name)
        self.about = self.published()
        self.partition_by = tuple(self.about.get("partition_by", partition_by))
        stored_format = self.about.get("format", file_format.name)
        self.format = (
            file_format
            if stored_format == file_format.name
            else FileFormat(stored_format)
        )
        self.is_gathered = bool(self.partition_by) and not few_partitions

    @property
    def exists(self) -> bool:
        return bool(self.about)

    @property
    def edition(self) -> int:
        return self.about.get("edition", 0)

    @property
    def notes(self) -> Notes:
        return self.about.get("notes", {})

    def published(self) -> dict:
        """Read the table's current metadata from storage."""
        return json.loads(
            self.lake.files.read_text(f"{self.name}/{_METADATA_FILE}", if_missing="{}")
        )

    def read(self) -> DataFrame:
        """Read the published table. The DataFrame is valid until its underlying files are replaced."""
        if not self.exists:
            raise FileNotFoundError(f"Nothing has been published at {self.path}")
        return self.read_files(StructType.fromJson(self.about["schema"]), self.path)

    def read_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read the given partitions of the published table without listing files in the others."""
        schema = StructType.fromJson(self.about["schema"])
        folders = [
            folder
            for folder in map(self.folder_of, partitions)
            if self.lake.files.exists(f"{self.name}/{folder}")
        ]
        return (
            self.read_files(schema, self.path, folders)
            if folders
            else empty_dataframe(self.lake.spark, schema)
        )

    def read_files(
        self, schema: StructType, path: str, folders: Sequence[str] = ("",)
    ) -> DataFrame:
        reader = (
            self.lake.spark.read.format(self.format.name)
            .schema(schema)
            .option("basePath", path)
        )
        return reader.load(
            [escape_glob(f"{path}/{folder}") for folder in folders]
        ).select(*schema.names)

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect the distinct partition values in ``df`` to the driver, as one small tuple per partition."""
        partition_values = df.select(
            *[col(name).cast("string") for name in self.partition_by]
        )
        return {
            tuple(value or None for value in row)
            for row in partition_values.distinct().collect()
        }

    def folder_of(self, partition: Partition) -> str:
        catalog_utils = getattr(
            self.lake.spark._jvm,
            "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils",
        )
        return "/".join(
            map(catalog_utils.getPartitionPathString, self.partition_by, partition)
        )

    def replace(self, df: DataFrame, *, notes: Notes | None = None) -> "Table":
        Release(self.lake).replace(self, df).publish(notes)
        return self

    def append(self, df: DataFrame, *, notes: Notes | None = None) -> "Table":
        Release(self.lake).append(self, df).publish(notes)
        return self

    def replace_partitions(
        self,
        df: DataFrame,
        *,
        covering: Iterable[Partition] = (),
        notes: Notes | None = None,
    ) -> "Table":
        Release(self.lake).replace_partitions(self, df, covering).publish(notes)
        return self


class Release:
    """A multi-table transaction: changes are staged as drafts and then committed atomically."""

    def __init__(self, lake: Lake):
        self._lake = lake
        self._name = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"
        self._folder = f"_drafts/{self._name}"
        self._drafts: dict[str, tuple[Table, StructType, int]] = {}

    def replace(self, table: Table, df: DataFrame) -> "Release":
        return self._write(f"whole/{table.name}", table, df, depth=0)

    def replace_partitions(
        self, table: Table, df: DataFrame, covering: Iterable[Partition] = ()
    ) -> "Release":
        """Stage an overwrite of the partitions in ``df``. Partitions in ``covering`` with no new rows are emptied."""
        self._write(
            f"partitions/{table.name}", table, df, depth=len(table.partition_by)
        )
        for partition in covering if table.exists else ():
            self._lake.files.make(
                f"{self._folder}/partitions/{table.name}/{table.folder_of(partition)}"
            )
        return self

    def append(self, table: Table, df: DataFrame) -> "Release":
        return self._write(
            f"added/{table.name}", table, df, depth=len(table.partition_by) + 1
        )

    def draft(self, name: str, df: DataFrame, **table_options) -> DataFrame:
        """Stage a full overwrite of the named table and return the staged data for validation or downstream drafts."""
        return self.replace(self._lake.table(name, **table_options), df).read(name)

    def read(self, name: str) -> DataFrame:
        """Read a table's staged full overwrite. The DataFrame is valid until the release is published."""
        table, schema, _ = self._drafts[f"whole/{name}"]
        return table.read_files(schema, self._lake.path(f"{self._folder}/whole/{name}"))

    @property
    def tables(self) -> dict[str, Table]:
        return {table.name: table for table, _, _ in self._drafts.values()}

    def publish(self, notes: Notes | None = None) -> dict[str, Table]:
        files = self._lake.files
        for draft_path, (table, schema, _) in self._drafts.items():
            if table.published().get("edition", 0) != table.edition:
                raise FileExistsError(f"{table.path} was written by another run")
            metadata = {
                "format": table.format.name,
                "partition_by": table.partition_by,
                "schema": schema.jsonValue(),
            }
            metadata |= {
                "edition": table.edition + 1,
                "notes": {**table.notes, **(notes or {})},
            }
            files.write_text(
                f"{self._folder}/{draft_path}/{_METADATA_FILE}",
                json.dumps(metadata, indent=1),
            )
        moves = [
            (draft_path, table.name, depth)
            for draft_path, (table, _, depth) in self._drafts.items()
        ]
        files.write_text(f"{self._folder}/{_MOVES_FILE}", json.dumps(moves))

        files.move(self._folder, f"_pending/{self._name}")
        self._lake.complete(self._name)
        for table in self.tables.values():
            table.about = table.published()
        return self.tables

    def _write(
        self, draft_path: str, table: Table, df: DataFrame, depth: int
    ) -> "Release":
        output_df = (
            df.hint("rebalance", *table.partition_by) if table.is_gathered else df
        )
        table.format.writer(output_df, *table.partition_by).save(
            self._lake.path(f"{self._folder}/{draft_path}")
        )
        self._drafts[draft_path] = table, df.schema, depth
        return self
