"""Load the daily feeds of all schools into date-partitioned tables."""

import json
from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    from_json,
    lit,
    try_element_at,
    unix_micros,
    when,
)

from edulake.defaults import FIRST_FEED_DAY, LAST_FEED_DAY
from edulake.functions.calendar import is_in_dates
from edulake.scratch import materialize
from edulake.sinks.table import Lake
from edulake.sources.feed_payloads import (
    PAYLOAD_KEY,
    get_current_pulls,
    get_first_pulls,
    get_pull_payloads,
    read_payloads,
    parse_typed_records,
)
from edulake.sources.feeds import (
    BEHAVIOR,
    CLASS_ATTENDANCE,
    DAILY_ATTENDANCE,
    MASTER_ATTENDANCE,
    Feed,
)
from edulake.sources.warehouse import Warehouse

# One year. Use smaller batches to backfill a large school network.
DAYS_PER_BATCH = 366

# Table metadata key that maps each loaded day to its pull's timestamp (microseconds) and payload count.
_LANDED_PULLS_KEY = "landed_pulls"


def in_date_range(first_day: date | None, last_day: date | None) -> Column:
    """Return whether ``feed_date`` is in the inclusive date range. Both bounds are optional."""
    feed_date = col("feed_date")
    condition = feed_date.isNotNull()
    if first_day:
        condition &= feed_date >= first_day
    if last_day:
        condition &= feed_date <= last_day
    return condition


def tagged_records(
    payloads: DataFrame,
    feed: Feed,
    *,
    tag_deleted: bool = False,
    keep_whole: bool = False,
) -> DataFrame:
    """Parse all readable payloads into typed records tagged with feed date, pull timestamp and school.

    Feeds with deletions also get ``is_deleted``: 1, 0, or null if the school does not report deletions.
    Deleted records have a null school unless ``tag_deleted`` is set. ``keep_whole`` adds the raw JSON ``record``.
    """
    records = parse_typed_records(
        payloads, feed.schema, with_deleted=feed.has_deletions, keep_whole=keep_whole
    )
    raw_columns = ["record"] if keep_whole else []
    if not feed.has_deletions:
        return records.select(
            "feed_date", "pulled_at", "school_name", *feed.schema, *raw_columns
        )
    is_deleted = col("deleted")
    return records.select(
        "feed_date",
        "pulled_at",
        when(~is_deleted | tag_deleted, col("school_name")).alias("school_name"),
        *feed.schema,
        when(col("reports_deletions"), is_deleted.cast("int")).alias("is_deleted"),
        *raw_columns,
    )


def _lookup_pull_timestamp(pulls_by_day: dict[str, dict[str, int]]) -> Column:
    pull_map = from_json(
        lit(json.dumps(pulls_by_day)), "map<string, struct<at: bigint>>"
    )
    return try_element_at(pull_map, col("feed_date").cast("string"))["at"]


class DailyFeedLoader:
    """Incremental loader for a daily feed's table, with catch-up and refresh modes.

    The table metadata (``notes``) tracks the pull loaded for each day. It is committed with the partitions
    in batches of ``days_per_step``, so a partially written day does not count as loaded and an interruption
    loses at most one batch. A day whose pull has late-arriving payloads is re-evaluated, and removed if that
    pull has failed and there is no replacement. Only pulls that could still change a day are parsed.
    Empty and failed pulls are never loaded and never overwrite data. Each stored row keeps its raw ``record``.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        output_dir: str | None,
        feed: Feed,
        days_per_step: int = DAYS_PER_BATCH,
        tag_deleted: bool = False,
    ):
        self._payloads = read_payloads(Warehouse(spark, source_dir), feed.name)
        self._table = Lake(spark, output_dir).table(
            f"feeds/{feed.name}", partition_by=["feed_date"]
        )
        self._records = partial(
            tagged_records, feed=feed, tag_deleted=tag_deleted, keep_whole=True
        )
        self._days_per_step = days_per_step

    def catch_up(self, first_day: date | None, last_day: date | None) -> DataFrame:
        """Backfill each missing day from its first written pull."""
        date_filter = in_date_range(first_day, last_day)
        stale_days = self._days_with_grown_pulls(date_filter)
        self._land(
            get_first_pulls(
                self._payloads.filter(
                    date_filter & self._landed_at(stale_days).isNull()
                )
            ),
            stale_days,
        )
        return self.stored().filter(date_filter).drop("record")

    def refresh(self, first_day: date | None, last_day: date | None) -> DataFrame:
        """Load the days that are missing or have a written pull newer than the stored one."""
        date_filter = in_date_range(first_day, last_day)
        stale_days = self._days_with_grown_pulls(date_filter)
        is_newer = coalesce(
            unix_micros("pulled_at") > self._landed_at(stale_days), lit(True)
        )
        self._land(
            get_current_pulls(self._payloads.filter(date_filter & is_newer)), stale_days
        )
        return self.stored().filter(date_filter).drop("record")

    def stored(self) -> DataFrame:
        return (
            self._table.read()
            if self._table.exists
            else self._records(self._payloads).limit(0)
        )

    @property
    def _landed(self) -> dict[str, dict[str, int]]:
        return self._table.notes.get(_LANDED_PULLS_KEY, {})

    def _days_with_grown_pulls(self, date_filter: Column) -> set[str]:
        if not self._landed:
            return set()
        payload_counts = (
            self._payloads.filter(
                date_filter
                & (unix_micros("pulled_at") == _lookup_pull_timestamp(self._landed))
            )
            .groupBy(col("feed_date").cast("string"))
            .agg(count_distinct("payload_id"))
        )
        return {
            day
            for day, count in payload_counts.collect()
            if count > self._landed[day]["payloads"]
        }

    def _landed_at(self, excluded_days: Collection[str]) -> Column:
        """Return the timestamp of the pull loaded for a payload's day, or null if the day is missing or excluded."""
        return _lookup_pull_timestamp(
            {
                day: pull
                for day, pull in self._landed.items()
                if day not in excluded_days
            }
        )

    def _land(self, pulls: DataFrame, stale_days: Collection[str]) -> None:
        """Load at most one pull per day, and drop the partitions of ``stale_days`` that have no pull."""
        selected_pulls = pulls.select(
            col("feed_date").cast("string"), unix_micros("pulled_at"), "payloads"
        ).collect()
        pending = dict.fromkeys(stale_days) | {
            day: {"at": pulled_at, "payloads": count}
            for day, pulled_at, count in selected_pulls
        }
        for start in range(0, len(pending), self._days_per_step):
            batch = {
                day: pending[day]
                for day in sorted(pending)[start : start + self._days_per_step]
            }
            in_batch = is_in_dates("feed_date", batch) & (
                unix_micros("pulled_at") == _lookup_pull_timestamp(batch)
            )
            self._table.replace_partitions(
                self._records(
                    self._payloads.filter(in_batch).dropDuplicates(list(PAYLOAD_KEY))
                ),
                covering=[(day,) for day in batch],
                notes={
                    _LANDED_PULLS_KEY: {
                        day: pull
                        for day, pull in (self._landed | batch).items()
                        if pull
                    }
                },
            )


def read_current_master_attendance(
    warehouse: Warehouse, first_day: date, last_day: date
) -> DataFrame:
    """Read the master attendance records that a refresh would load, directly from the payloads."""
    payloads = read_payloads(warehouse, MASTER_ATTENDANCE.name).filter(
        in_date_range(first_day, last_day)
    )
    return tagged_records(
        get_pull_payloads(payloads, materialize(get_current_pulls(payloads))),
        MASTER_ATTENDANCE,
    )


def behavior_landing(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    days_per_step: int = DAYS_PER_BATCH,
    tag_deleted: bool = False,
) -> DataFrame:
    """Load the daily behaviour records for all schools, including deleted records."""
    loader = DailyFeedLoader(
        spark, source_dir, output_dir, BEHAVIOR, days_per_step, tag_deleted
    )
    return loader.refresh(first_day, last_day)


def daily_attendance_landing(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    days_per_step: int = DAYS_PER_BATCH,
) -> DataFrame:
    """Load the daily morning attendance for all schools."""
    loader = DailyFeedLoader(
        spark, source_dir, output_dir, DAILY_ATTENDANCE, days_per_step
    )
    return loader.refresh(first_day, last_day)


def class_attendance_landing(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    first_day: date | None = None,
    last_day: date | None = None,
    days_per_step: int = DAYS_PER_BATCH,
) -> DataFrame:
    """Load the daily per-class attendance for all schools."""
    loader = DailyFeedLoader(
        spark, source_dir, output_dir, CLASS_ATTENDANCE, days_per_step
    )
    return loader.refresh(first_day, last_day)


def master_attendance_catch_up(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    first_day: date = FIRST_FEED_DAY,
    last_day: date = LAST_FEED_DAY,
    days_per_step: int = DAYS_PER_BATCH,
) -> DataFrame:
    """Backfill the missing days of master attendance, skipping days that are already fully loaded."""
    loader = DailyFeedLoader(
        spark, source_dir, output_dir, MASTER_ATTENDANCE, days_per_step
    )
    return loader.catch_up(first_day, last_day)


def master_attendance_weekly_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    first_day: date = FIRST_FEED_DAY,
    run_date: date = LAST_FEED_DAY,
    days_per_step: int = DAYS_PER_BATCH,
) -> DataFrame:
    """Refresh year-to-date master attendance so that late corrections replace the initial load."""
    loader = DailyFeedLoader(
        spark, source_dir, output_dir, MASTER_ATTENDANCE, days_per_step
    )
    return loader.refresh(first_day, run_date)
