"""Declared schemas of every table the jobs read or write, and the feature sets.

Schemas are declared, never inferred, so that a file with a missing or
retyped column fails at read time instead of producing a silently different
table.
"""

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampType)


def _fields(*pairs):
    return StructType([StructField(name, dtype, True) for name, dtype in pairs])


ARCHIVE = _fields(
    ("event_id", LongType()),
    ("type", StringType()),
    ("actor", _fields(("id", LongType()), ("login", StringType()))),
    ("repo", _fields(("id", LongType()), ("name", StringType()))),
    ("payload", StringType()),
    ("created_at", TimestampType()),
    ("period", StringType()),
)

TRACKED_REPOS = _fields(
    ("repo_id", LongType()), ("repo_name", StringType()), ("team", StringType()),
    ("active", BooleanType()), ("added_at", TimestampType()), ("default_branch", StringType()),
)

CHAT_MESSAGES = _fields(
    ("message_id", LongType()), ("session_id", LongType()), ("sent_at", TimestampType()),
    ("page", StringType()), ("login", StringType()), ("text", StringType()),
)

INTENT_RULES = _fields(
    ("rule_id", LongType()), ("intent_rank", IntegerType()), ("intent", StringType()),
    ("kind", StringType()), ("terms", ArrayType(StringType())), ("excluded", ArrayType(StringType())),
    ("page", StringType()), ("weight", IntegerType()),
)

MODEL_CALLS = _fields(
    ("call_id", LongType()), ("called_at", TimestampType()), ("model", StringType()),
    ("endpoint", StringType()), ("seconds", DoubleType()), ("status", StringType()),
    ("developer", StringType()),
)

SCOPED = _fields(
    ("created_at", TimestampType()), ("event_date", DateType()), ("event_type", StringType()),
    ("repo_name", StringType()), ("actor_login", StringType()), ("action", StringType()),
    ("number", LongType()), ("pr_merged", BooleanType()), ("review_state", StringType()),
)

DAILY_COUNTS = ("commits", "prs_opened", "prs_reopened", "prs_closed", "prs_merged",
                "reviews_given", "issues_opened", "issues_reopened", "issues_closed", "active_hours")

DAILY = _fields(
    ("event_date", DateType()), ("repo_name", StringType()), ("developer", StringType()),
    *[(c, LongType()) for c in DAILY_COUNTS],
)

LIFECYCLE = _fields(
    ("repo_name", StringType()), ("pr_number", LongType()), ("author_login", StringType()),
    ("opened_at", TimestampType()), ("closed_at", TimestampType()), ("merged", BooleanType()),
    ("time_to_close_hours", LongType()), ("reviews_count", LongType()), ("approvals_count", LongType()),
    ("changes_requested_count", LongType()), ("commented_count", LongType()),
)

WEEKLY = _fields(
    ("repo_name", StringType()), ("week_start", DateType()), ("commits", LongType()),
    ("prs_opened", LongType()), ("prs_merged", LongType()), ("reviews_given", LongType()),
    ("avg_active_hours_per_dev_day", DoubleType()),
)

COMMIT_TEXT = _fields(
    ("developer_id", StringType()), ("commit_message", StringType()), ("commit_sha", StringType()),
    ("created_at", TimestampType()), ("repo_name", StringType()),
)

# Feature sets; their order is the column order models see.
BASE = ("commits", "prs_opened", "prs_merged", "prs_closed", "reviews_given",
        "issues_opened", "issues_closed", "active_hours")
SEQUENCE = ("prs_opened", "prs_merged", "prs_closed", "reviews_given", "issues_opened",
            "issues_closed", "day_of_week", "is_weekend", "week_number")
LAG = ("prs_opened", "prs_merged", "prs_closed", "reviews_given", "issues_opened",
       "issues_closed", "active_hours", "day_of_week", "is_weekend", "week_number")
PROFILE = ("commits", "prs_opened", "prs_merged", "reviews_given", "issues_opened",
           "issues_closed", "active_hours")
ANOMALY = ("commits", "prs_opened", "prs_merged", "reviews_given", "issues_closed", "active_hours")
WEEKLY_FEATURES = ("commits", "prs_opened", "prs_merged", "reviews_given", "avg_active_hours_per_dev_day")
CALENDAR = ("day_of_week", "is_weekend", "week_number")
