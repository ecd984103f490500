"""Feed definitions and record schemas for the behaviour service."""

from dataclasses import dataclass

from edulake.functions.json_records import RecordSchema


@dataclass(frozen=True)
class Feed:
    name: str
    schema: RecordSchema
    has_deletions: bool = False

    def fields(self, *names: str) -> RecordSchema:
        """Return a subset of the schema so that a job parses only the fields it needs."""
        return {name: self.schema[name] for name in names}


_STUDENT_RECORD_SCHEMA = {"id": "bigint", "student_number": "bigint"}

# Daily feeds, requested one day at a time.
BEHAVIOR = Feed(
    "behavior",
    {
        **_STUDENT_RECORD_SCHEMA,
        "staff_id": "bigint",
        "behavior": "string",
        "points": "int",
        "recorded_at": "timestamp",
        "notes": "string",
    },
    has_deletions=True,
)
DAILY_ATTENDANCE = Feed(
    "daily-attendance",
    {**_STUDENT_RECORD_SCHEMA, "code": "string", "taken_at": "timestamp"},
)
MASTER_ATTENDANCE = Feed(
    "master-attendance",
    {**_STUDENT_RECORD_SCHEMA, "code": "string", "excused": "boolean"},
)
CLASS_ATTENDANCE = Feed(
    "class-attendance",
    {
        **_STUDENT_RECORD_SCHEMA,
        "period": "string",
        "section_name": "string",
        "code": "string",
    },
)
DAILY_FEEDS = tuple(
    feed.name
    for feed in (BEHAVIOR, DAILY_ATTENDANCE, MASTER_ATTENDANCE, CLASS_ATTENDANCE)
)

# Snapshot feeds, which always return the full table.
REFERRALS = Feed(
    "referrals",
    {
        **_STUDENT_RECORD_SCHEMA,
        "staff_id": "bigint",
        "reason": "string",
        "referred_at": "timestamp",
    },
)
USERS = Feed(
    "users", {"id": "bigint", "name": "string", "title": "string", "active": "boolean"}
)
INCIDENTS = Feed(
    "incidents",
    {
        **_STUDENT_RECORD_SCHEMA,
        "referral_id": "bigint",
        "category": "string",
        "issued": {"date": "date", "staff_id": "bigint"},
        "details": "string",
        "actions": [{"action_id": "bigint", "name": "string", "minutes": "int"}],
    },
)
SUSPENSIONS = Feed(
    "suspensions",
    {
        **_STUDENT_RECORD_SCHEMA,
        "incident_id": "bigint",
        "penalties": [
            {
                "penalty_id": "bigint",
                "name": "string",
                "start_date": "date",
                "end_date": "date",
            }
        ],
    },
)
SNAPSHOT_FEEDS = tuple(feed.name for feed in (REFERRALS, USERS, INCIDENTS, SUSPENSIONS))
