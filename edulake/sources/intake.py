"""Convert raw files and manually maintained lists into input table rows."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    explode,
    from_json,
    lit,
    unix_millis,
    xxhash64,
)

from edulake.functions.json_records import (
    RecordSchema,
    zip_raw_records,
    text_record_type,
    cast_fields,
)
from edulake.functions.json_values import (
    ANY_ARRAY,
    contains_only_objects,
    parse_json_strict,
)
from edulake.session import configure
from edulake.sources.schemas import SCHEMAS


def build_schools_table(
    spark: SparkSession, columns: Mapping[str, Sequence]
) -> DataFrame:
    """Build the ``schools`` table from a config that maps each of its three columns to a list of values."""
    rows = zip(
        columns["schoolid"],
        columns["school_name"],
        columns["school_abbrev"],
        strict=True,
    )
    return spark.createDataFrame(list(rows), SCHEMAS["schools"])


def unpack_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Extract ``assessment_files`` rows from the zip archives in ``<folder>/district_id=<n>/``.

    Tasks unpack the archives in memory, one member at a time. The archive's modification time is
    used as ``downloaded_at``. Invalid UTF-8 bytes are decoded as replacement characters.
    """

    # Nested so that it is serialized by value and executors don't need this package installed.
    def unzip_batches(batches):
        for batch in batches:
            for row_index, content in enumerate(batch["content"]):
                keys = {
                    key: batch[key].slice(row_index, 1)
                    for key in ("district_id", "downloaded_at")
                }
                with zipfile.ZipFile(io.BytesIO(content.as_py())) as archive:
                    members = {
                        path.rpartition("/")[2]: path
                        for path in archive.namelist()
                        if not path.endswith("/")
                    }
                    for name, path in members.items():
                        text = archive.read(path).decode("utf-8", errors="replace")
                        yield pa.record_batch(
                            {**keys, "file_name": [name], "csv_text": [text]}
                        )

    return (
        spark.read.load(str(folder), format="binaryFile", pathGlobFilter="*.zip")
        .select(
            col("district_id").cast("bigint"),
            col("modificationTime").alias("downloaded_at"),
            "content",
        )
        .mapInArrow(unzip_batches, SCHEMAS["assessment_files"])
    )


def read_record_files(
    spark: SparkSession, path: str, schema: RecordSchema
) -> DataFrame:
    """Read typed rows from files that each contain one JSON array of records. A malformed file fails the query."""

    def parse_records_as(record_type: str) -> Column:
        return from_json("value", f"array<{record_type}>")

    records = zip_raw_records(
        parse_records_as(text_record_type(schema)), parse_records_as("variant"), schema
    )
    is_valid = contains_only_objects(parse_json_strict(col("value"), ANY_ARRAY))
    error_message = concat(
        col("_metadata.file_path"), lit(" is not a JSON array of records")
    )
    files = (
        configure(spark)
        .read.text(str(path), wholetext=True)
        .filter(assert_true(is_valid, error_message).isNull())
    )
    return files.select(explode(records).alias("record")).select(
        *cast_fields(col("record"), schema)
    )


def poll_tables(
    spark: SparkSession, folder: str, polled_at: datetime, *, service_up: bool = True
) -> DataFrame:
    """Build ``table_polls`` rows with the last modified time of each ``<folder>/district_id=<n>/table_id=<name>/``.

    Only the file listing is used; no file is opened.
    """
    return (
        spark.read.load(str(folder), format="binaryFile")
        .groupBy(col("district_id").cast("bigint").alias("district_id"), "table_id")
        .agg(unix_millis(F.max("modificationTime")).alias("last_modified_time"))
        .select(
            xxhash64("district_id", "table_id", lit(polled_at)).alias("poll_id"),
            "district_id",
            col("table_id").cast("string"),
            lit(polled_at).alias("polled_at"),
            "last_modified_time",
            lit(service_up).alias("service_up"),
        )
    )
