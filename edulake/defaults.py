"""Default reporting period for jobs. Schedulers override these values."""

from datetime import date, datetime, timezone

# Last date included in attendance reports.
RUN_DATE = date(2020, 1, 31)

# Calendar year in which the current school year began.
SCHOOL_YEAR = 2019

# Date range for loading the daily feeds.
FIRST_FEED_DAY = date(2019, 8, 19)
LAST_FEED_DAY = date(2020, 2, 2)

# Time at which the feeds are checked for missing dates.
FEED_CHECK_AT = datetime(2020, 2, 4, 3, tzinfo=timezone.utc)

# The initial load of daily totals covers attendance marks ingested before this timestamp.
TOTALS_FIRST_BUILT_AT = datetime(2020, 1, 15, tzinfo=timezone.utc)

# End of the start-of-year window used to train the absence risk model.
LAST_EARLY_DAY = date(2019, 10, 31)

# Time zone for school calendar dates (US Central).
SCHOOL_TIME_ZONE = "America/Chicago"
