"""Declared schemas of the stored tables and of the rollups this library writes.

All instants are epoch milliseconds in ``long`` columns; hour and day buckets are
counted from the epoch in UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

# The grain of the experiment rollups: one cell per project, environment,
# experiment, variation and segment.
CELL = ["projectId", "environment", "experimentName", "variation", "segment"]

SESSIONS = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("projectId", T.StringType()),
        T.StructField("userId", T.StringType()),
        T.StructField("environment", T.StringType()),
        T.StructField("segments", T.ArrayType(T.StringType())),
        T.StructField("timestamp", T.LongType()),
        T.StructField("hourNumber", T.IntegerType()),
    ]
)

ACTIVITIES = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("sessionId", T.StringType()),
        T.StructField("userAction", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

EXPERIMENTS_EXPORT = T.StructType(
    [
        T.StructField("projectId", T.StringType()),
        T.StructField("_id", T.StructType([T.StructField("experimentName", T.StringType())])),
        T.StructField("startTime", T.LongType()),
        T.StructField("endTime", T.LongType()),
    ]
)

EXPERIMENTS = T.StructType(
    [
        T.StructField("projectId", T.StringType()),
        T.StructField("experimentName", T.StringType()),
        T.StructField("startTime", T.LongType()),
        T.StructField("endTime", T.LongType()),
    ]
)

ASSIGNMENTS = T.StructType(
    [
        T.StructField("projectId", T.StringType()),
        T.StructField("experimentName", T.StringType()),
        T.StructField("userId", T.StringType()),
        T.StructField("variation", T.StringType()),
    ]
)

BATCH_RUNS = T.StructType(
    [
        T.StructField("batchName", T.StringType()),
        T.StructField("startTime", T.LongType()),
        T.StructField("endTime", T.LongType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("error", T.StringType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

REQUESTS = T.StructType(
    [
        T.StructField("requestId", T.LongType()),
        T.StructField("receivedAt", T.TimestampType()),
        T.StructField("projectId", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

EXPERIMENT_SESSIONS = T.StructType(
    [
        T.StructField("sessionId", T.StringType()),
        T.StructField("projectId", T.StringType()),
        T.StructField("environment", T.StringType()),
        T.StructField("userId", T.StringType()),
        T.StructField("experimentName", T.StringType()),
        T.StructField("variation", T.StringType()),
        T.StructField("hourNumber", T.IntegerType()),
        T.StructField("segments", T.ArrayType(T.StringType())),
    ]
)

SESSION_STATS = T.StructType(
    [T.StructField(c, T.StringType()) for c in CELL]
    + [
        T.StructField("hourNumber", T.IntegerType()),
        T.StructField("dayNumber", T.LongType()),
        T.StructField("count", T.LongType()),
        T.StructField("_id", T.StringType()),
    ]
)

ACTIVITY_STATS = T.StructType(
    [T.StructField(c, T.StringType()) for c in CELL]
    + [
        T.StructField("hourNumber", T.IntegerType()),
        T.StructField("userAction", T.StringType()),
        T.StructField("dayNumber", T.LongType()),
        T.StructField("count", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("_id", T.StringType()),
    ]
)

SESSION_STATS_KEY = CELL + ["hourNumber"]
ACTIVITY_STATS_KEY = CELL + ["hourNumber", "userAction"]

# The report's nested value: variation -> segment -> sessions and per-action totals.
ACTION_TOTALS = T.StructType(
    [T.StructField("count", T.LongType()), T.StructField("amount", T.DoubleType())]
)
SEGMENT_REPORT = T.StructType(
    [
        T.StructField("sessions", T.LongType()),
        T.StructField("actions", T.MapType(T.StringType(), ACTION_TOTALS)),
    ]
)
VARIATION_REPORT = T.StructType(
    [T.StructField("segments", T.MapType(T.StringType(), SEGMENT_REPORT))]
)
REPORT_VARIATIONS = T.MapType(T.StringType(), VARIATION_REPORT)

MAU_TABLE = T.StructType(
    [
        T.StructField("dayNumber", T.LongType()),
        T.StructField("projectId", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("_id", T.StringType()),
    ]
)
MAU_KEY = ["date", "projectId"]

PERFORMANCE_TABLE = T.StructType(
    [
        T.StructField("dayNumber", T.LongType()),
        T.StructField("projectId", T.StringType()),
        T.StructField("userAction", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("numberOfSessions", T.LongType()),
        T.StructField("_id", T.StringType()),
    ]
)
PERFORMANCE_KEY = ["date", "userAction", "projectId"]
