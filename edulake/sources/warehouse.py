"""Read and validate the input tables in the warehouse directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from edulake.concurrency import map_concurrently
from edulake.session import get_job_session
from edulake.sources.schemas import SCHEMAS
from edulake.storage import escape_glob


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input table or has a different type."""


class Warehouse:
    """Reader for input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = get_job_session(spark)
        self.folder = escape_glob(str(folder).rstrip("/"))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, or infer the schema if none is declared."""
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table's existing and newly added files as a stream."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A glob pattern allows the source to be either a single file or a directory.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def check(self, required_columns: dict[str, tuple[str, ...]]) -> None:
        """Raise :class:`SchemaMismatchError` unless each table has the required columns with their declared types."""

        def find_schema_errors(name: str) -> list[str]:
            declared_schema = StructType.fromDDL(SCHEMAS[name])
            actual_types = dict(self.spark.read.parquet(self.path(name)).dtypes)
            expected_types = {
                column: declared_schema[column].dataType.simpleString()
                for column in required_columns[name]
            }
            return [
                f"{name}.{column} is {actual_types.get(column, 'missing')}, expected {data_type}"
                for column, data_type in expected_types.items()
                if actual_types.get(column) != data_type
            ]

        errors = [
            error
            for table_errors in map_concurrently(
                self.spark, find_schema_errors, required_columns
            )
            for error in table_errors
        ]
        if errors:
            raise SchemaMismatchError("; ".join(errors))
