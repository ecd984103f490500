"""Read, validate and parse responses from the behaviour service.

A *pull* requests one feed from every school, as a full snapshot or for one day. Each school returns *payloads*::

    {"data": [<live record>, ...], "deleted_data": [<deleted record>, ...]}

A pull's outcome is ``written`` only if all of its payloads are valid and it has at least one record.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    from_json,
    map_contains_key,
    posexplode,
    size,
    struct,
    when,
)

from edulake.functions.json_numbers import protect_numbers, restore_numbers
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
from edulake.operators.joins import null_safe_join
from edulake.operators.rows import with_costly_column
from edulake.scratch import materialize
from edulake.sources.warehouse import Warehouse

FEED_DAY_KEY = ("feed", "feed_date")
PULL_KEY = (*FEED_DAY_KEY, "pulled_at")
PAYLOAD_KEY = (*PULL_KEY, "school_name", "payload_id")

_LIVE, _DELETED = "data", "deleted_data"


def read_payloads(warehouse: Warehouse, *feeds: str) -> DataFrame:
    """Read the logged payloads for the given feeds, or for all feeds if none are given."""
    payloads = warehouse.table("feed_payloads")
    return payloads.filter(col("feed").isin(*feeds)) if feeds else payloads


def check_payloads(payloads: DataFrame) -> DataFrame:
    """Validate payloads, adding ``problem`` (null if valid) and the ``live_rows`` and ``deleted_rows`` counts."""
    response = col("reply")
    failure_reason = (
        when(col("body").isNull(), "no_body")
        .when(response.isNull(), "not_a_json_object")
        .when(~contains_only_objects(response[_LIVE]), "bad_data")
        .when(
            map_contains_key(response, _DELETED)
            & ~contains_only_objects(response[_DELETED]),
            "bad_deleted_data",
        )
    )

    def count_records(section: str) -> Column:
        has_valid_section = col("problem").isNull() & response[section].isNotNull()
        return when(has_valid_section, size(response[section])).otherwise(0)

    parsed_body = parse_json_strict(col("body"), f"map<string, {ANY_ARRAY}>")
    return (
        with_costly_column(payloads, "reply", parsed_body)
        .withColumn("problem", failure_reason)
        .withColumns(
            {"live_rows": count_records(_LIVE), "deleted_rows": count_records(_DELETED)}
        )
        .drop("reply")
    )


def audit_pulls(checked_payloads: DataFrame) -> DataFrame:
    """Aggregate checked payloads into one row per pull, with its counts and ``outcome``."""
    outcome = (
        when(col("bad_payloads") > 0, "failed")
        .when(col("live_rows") + col("deleted_rows") == 0, "empty")
        .otherwise("written")
    )
    return (
        checked_payloads.select(
            *PULL_KEY, "payload_id", "problem", "live_rows", "deleted_rows"
        )
        .distinct()
        .groupBy(*PULL_KEY)
        .agg(
            count("*").alias("payloads"),
            count("problem").alias("bad_payloads"),
            F.sum("live_rows").alias("live_rows"),
            F.sum("deleted_rows").alias("deleted_rows"),
        )
        .withColumn("outcome", outcome)
    )


def with_current_flag(pulls: DataFrame) -> DataFrame:
    """Flag the latest written pull per feed and day. Each window partition has only one row per attempt."""
    written_at = when(col("outcome") == "written", col("pulled_at"))
    latest_written_at = F.max(written_at).over(Window.partitionBy(*FEED_DAY_KEY))
    return pulls.withColumn(
        "is_current", col("pulled_at").eqNullSafe(latest_written_at)
    )


def get_written_pulls(payloads: DataFrame) -> DataFrame:
    """Return the pulls eligible for landing, each with its ``payloads`` count."""
    return (
        audit_pulls(check_payloads(payloads))
        .filter(col("outcome") == "written")
        .select(*PULL_KEY, "payloads")
    )


def _select_pull_per_day(
    payloads: DataFrame, agg_func: Callable[[Column], Column]
) -> DataFrame:
    selected_pull = agg_func(struct("pulled_at", "payloads")).alias("pull")
    return (
        get_written_pulls(payloads)
        .groupBy(*FEED_DAY_KEY)
        .agg(selected_pull)
        .select(*FEED_DAY_KEY, "pull.*")
    )


def get_current_pulls(payloads: DataFrame) -> DataFrame:
    """Return the latest written pull for each feed and day."""
    return _select_pull_per_day(payloads, F.max)


def get_first_pulls(payloads: DataFrame) -> DataFrame:
    """Return the earliest written pull for each feed and day."""
    return _select_pull_per_day(payloads, F.min)


def get_pull_payloads(payloads: DataFrame, pulls: DataFrame) -> DataFrame:
    """Return the deduplicated payloads for the given pulls."""
    return null_safe_join(
        payloads, pulls.select(*PULL_KEY), PULL_KEY, "left_semi"
    ).dropDuplicates(list(PAYLOAD_KEY))


def read_current_snapshots(warehouse: Warehouse, *feeds: str) -> DataFrame:
    """Read the payloads from the current pulls of the given snapshot feeds."""
    payloads = read_payloads(warehouse, *feeds).filter(col("feed_date").isNull())
    return get_pull_payloads(payloads, materialize(get_current_pulls(payloads)))


def _parse_response(record_type: str, with_deleted: bool) -> Column:
    sections = (_LIVE, _DELETED) if with_deleted else (_LIVE,)
    response_schema = ", ".join(
        f"{section} array<{record_type}>" for section in sections
    )
    return from_json(protect_numbers(col("body")), response_schema)


def _get_records_array(response: Column, with_deleted: bool) -> Column:
    return (
        concat(response[_LIVE], coalesce(response[_DELETED], array()))
        if with_deleted
        else response[_LIVE]
    )


def _explode_records(
    responses: DataFrame, records: Column, with_deleted: bool
) -> DataFrame:
    exploded_records = posexplode(records).alias("position", "record")
    if not with_deleted:
        return responses.select(*PAYLOAD_KEY, exploded_records)
    response = col("reply")
    return (
        responses.withColumns(
            {
                "live_rows": size(response[_LIVE]),
                "reports_deletions": response[_DELETED].isNotNull(),
            }
        )
        .select(*PAYLOAD_KEY, "live_rows", "reports_deletions", exploded_records)
        .withColumn("deleted", col("position") >= col("live_rows"))
        .drop("live_rows")
    )


def parse_raw_records(
    valid_payloads: DataFrame, *, with_deleted: bool = False
) -> DataFrame:
    """Explode valid payloads into one row per live record, with its ``position`` and raw JSON in ``record``.

    ``with_deleted`` appends the deleted records after the live ones and adds two flags: ``deleted``,
    and ``reports_deletions``, which indicates whether the payload has a ``deleted_data`` section.
    """
    responses = with_costly_column(
        valid_payloads, "reply", _parse_response("string", with_deleted)
    )
    records = _explode_records(
        responses, _get_records_array(col("reply"), with_deleted), with_deleted
    )
    return records.withColumn("record", restore_numbers(col("record")))


def parse_typed_records(
    valid_payloads: DataFrame,
    schema: RecordSchema,
    *,
    with_deleted: bool = False,
    keep_whole: bool = False,
) -> DataFrame:
    """Like :func:`parse_raw_records`, with fields cast to ``schema``. Drops ``record`` unless ``keep_whole`` is set."""
    responses = with_costly_column(
        valid_payloads, "reply", _parse_response(text_record_type(schema), with_deleted)
    )
    text_records = _get_records_array(col("reply"), with_deleted)
    variant_records, json_records = (
        _get_records_array(_parse_response(dtype, with_deleted), with_deleted)
        for dtype in ("variant", "string")
    )
    raw_records = zip_raw_records(text_records, variant_records, schema)
    record = col("record")
    if not keep_whole:
        return (
            _explode_records(responses, raw_records, with_deleted)
            .select("*", *cast_fields(record, schema))
            .drop("record")
        )
    return (
        _explode_records(
            responses,
            arrays_zip(raw_records.alias("raw"), json_records.alias("json")),
            with_deleted,
        )
        .select("*", *cast_fields(record["raw"], schema))
        .withColumn("record", restore_numbers(record["json"]))
    )
