"""Defaults shared by every job.  Each is also a parameter of the function that uses it."""

from __future__ import annotations

import datetime as dt

# Run time used when a caller gives none: the clock is never read inside an operator.
AS_OF = dt.datetime(2021, 7, 1, 0, 0, 0)

# Roster provenance values (column `source`).
SOURCE_NATIONAL = "National Email List"
SOURCE_EVENTS = "Mobilize"
SOURCE_FORM = "Interest Form"
SOURCE_ENTRY = "Data Entry Sheet"

# Response channels (column `channel` of the responses table).
CHANNEL_FORM = "Interest Form"
CHANNEL_ENTRY = "Data Entry"

# Hub stages.
STAGE_SCHEDULED = "scheduled"
STAGE_SETUP = "set up"

# Engagement classes, in the order the rules test them.
STATUS_HOT = "HOT LEAD"
STATUS_NEW = "Prospective/New Member"
STATUS_ACTIVE = "Active Member"
STATUS_INACTIVE = "Inactive Member"
STATUS_NEVER = "Never got involved"
STATUS_ERROR = "error"

# Status age limits in days: up to HOT_DAYS is a hot lead, up to NEW_DAYS a new member.
HOT_DAYS = 7
NEW_DAYS = 60

# National consent: the national committee, subscribed email status, opted-in phone statuses.
NATIONAL_COMMITTEE = 80541
EMAIL_SUBSCRIBED = (2,)
PHONE_OPTED_IN = (1, 2)

# Minimum age, as a difference of calendar years (year(as_of) - birth year > MIN_AGE - 1).
MIN_AGE = 18

# National source timestamps are kept in EST all year: UTC = source time + 5 hours.
SOURCE_UTC_OFFSET_HOURS = 5

# National sync skips addresses modified within this many seconds after the watermark.
WATERMARK_GRACE_SECONDS = 60

# Great-circle distances use this earth radius, in miles.
EARTH_RADIUS_MILES = 3958.8

# Response digests: question headers are clipped to this many characters; a record with
# more non-blank cells than DIGEST_MAX_CELLS gets the fixed notice instead.
DIGEST_HEADER_CHARS = 20
DIGEST_MAX_CELLS = 13
OVERFLOW_NOTICE = (
    "Too much data to display \n"
    "Use ctr + f to find persons data\n"
    "in Interest Form or Data Entry sheet"
)

# Snapshot phone column width in the warehouse.
SNAPSHOT_PHONE_WIDTH = 12

# CRM delivery: pause after each successful upsert, per hub.
CRM_MIN_INTERVAL_SECONDS = 0.5
# Tasks that share one hub's deliveries, each pausing that many times longer.
CRM_LANES = 4

# Reasons written to the outbox.
REASON_CLAIMED = "claimed"
REASON_JOINED = "joined"

# Validation reasons of the hub checks.
CHECK_UNKNOWN_ZIP = "unknown zip"
CHECK_BAD_RADIUS = "bad radius"
CHECK_BAD_THRESHOLD = "bad threshold"
CHECK_NO_HOST_EMAIL = "no host email"
CHECK_NO_SIGNUPS = "no sign-ups"
CHECK_BAD_DATE = "bad date"

# The checks each job names; a hub failing one of them is skipped by that job.
GEO_CHECKS = (CHECK_UNKNOWN_ZIP, CHECK_BAD_RADIUS)
ATTENDANCE_CHECKS = (CHECK_BAD_THRESHOLD, CHECK_NO_HOST_EMAIL, CHECK_NO_SIGNUPS, CHECK_BAD_DATE)
