"""Incremental refresh of daily school totals for late-arriving attendance marks."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, count, try_divide, xxhash64

from edulake.defaults import RUN_DATE, TOTALS_FIRST_BUILT_AT
from edulake.functions.calendar import is_in_dates
from edulake.functions.scoring import SCORES
from edulake.plans.attendance.fact import score_membership, sum_scores, with_school
from edulake.plans.attendance.inputs import AttendanceInputs
from edulake.plans.attendance.rates import SCHOOL, aggregate_daily_totals
from edulake.scratch import materialize
from edulake.sinks.table import Lake

_APPLIED_MARKS_KEY = "applied_marks"
_DAYS_THROUGH_KEY = "days_through"


class IncrementalSchoolTotals:
    """A table of daily school totals, refreshed by date partition. Dates are YYYY-MM-DD strings."""

    def __init__(self, inputs: AttendanceInputs, lake: Lake, name: str):
        self._inputs = inputs
        self.table = lake.table(name, partition_by=["date"])

    def update(
        self,
        marks: DataFrame,
        touched_days: Iterable[str],
        notes: Mapping[str, object] | None = None,
    ) -> None:
        """Recompute ``touched_days`` and the days elapsed since the last update, using all of their marks.

        Runs a full build if the table does not exist yet.
        """
        inputs = self._inputs
        notes = {**(notes or {}), _DAYS_THROUGH_KEY: inputs.run_date.isoformat()}
        if not self.table.exists:
            self.table.replace(self._totals(inputs.members, marks), notes=notes)
        elif refresh_days := {*touched_days, *self.days_passed()}:
            needs_refresh = is_in_dates("date", refresh_days)
            totals = self._totals(
                inputs.members.filter(needs_refresh), marks.filter(needs_refresh)
            )
            self.table.replace_partitions(
                totals, covering=[(day,) for day in refresh_days], notes=notes
            )

    def days_passed(self) -> list[str]:
        watermark = date.fromisoformat(self.table.notes[_DAYS_THROUGH_KEY])
        run_date = self._inputs.run_date
        if run_date < watermark:
            raise ValueError(
                f"The totals already reach {watermark}, beyond the run date {run_date}"
            )
        return [
            (run_date - timedelta(days=offset)).isoformat()
            for offset in range((run_date - watermark).days)
        ]

    def _totals(self, membership: DataFrame, marks: DataFrame) -> DataFrame:
        totals_by_schoolid = sum_scores(
            score_membership(membership, marks), "date", "schoolid"
        )
        totals = aggregate_daily_totals(
            with_school(totals_by_schoolid, self._inputs.schools), SCHOOL.keys
        )
        return totals.withColumn("pct_present", try_divide("present", "enrolled"))


def diff_totals(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the dates and schools whose totals differ between two snapshots of the table."""
    keys = ["date", *SCHOOL.keys]
    old, new = (
        df.select(*keys, *[col(name).alias(f"{prefix}_{name}") for name in SCORES])
        for prefix, df in (("old", old), ("new", new))
    )
    old_scores, new_scores = (
        array(*[f"{prefix}_{name}" for name in SCORES]) for prefix in ("old", "new")
    )
    return old.join(new, keys, "full").filter(~old_scores.eqNullSafe(new_scores))


def _compute_daily_checksums(marks: DataFrame) -> dict[str, str]:
    """Return the row count and an order-independent checksum of each day's marks."""
    checksum = F.sum(xxhash64("studentid", "att_code").cast("decimal(38)"))
    return dict(
        marks.groupBy(col("date").cast("string"))
        .agg(concat_ws(":", count("*"), checksum))
        .collect()
    )


def attendance_incremental_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    first_built_at: datetime = TOTALS_FIRST_BUILT_AT,
) -> DataFrame:
    """Refresh the stored daily school totals and return the published totals that changed.

    The first run stores the totals as of ``first_built_at``. Every run then replaces only the days
    whose marks differ from those already applied, regardless of their sync timestamps. Each day's
    checksum of applied marks is committed with its data, so an interrupted run is safe to retry.
    """
    inputs = AttendanceInputs(spark, source_dir, run_date)
    totals = IncrementalSchoolTotals(
        inputs, Lake(spark, output_dir), "daily_school_totals"
    )
    marks = inputs.mark_versions.filter(col("date") <= run_date)
    if not totals.table.exists:
        initial_marks = marks.filter(col("synced_at") < first_built_at)
        totals.update(
            initial_marks,
            (),
            {_APPLIED_MARKS_KEY: _compute_daily_checksums(initial_marks)},
        )

    applied_checksums = totals.table.notes[_APPLIED_MARKS_KEY]
    current_checksums = _compute_daily_checksums(marks)
    changed_days = {
        day for day, _ in applied_checksums.items() ^ current_checksums.items()
    }
    needs_refresh = is_in_dates("date", {*changed_days, *totals.days_passed()})
    old_totals = materialize(totals.table.read().filter(needs_refresh))
    totals.update(marks, changed_days, {_APPLIED_MARKS_KEY: current_checksums})
    return diff_totals(old_totals, totals.table.read().filter(needs_refresh))
