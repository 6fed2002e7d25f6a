"""Column expressions shared by the jobs: buckets, labels, row ids and id checks.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation. None of it depends on the session time zone: dates are derived
from day numbers with ``date_from_unix_date``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from splitscope.schemas import DAY_MS, HOUR_MS


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_number(ts: str | Column = "timestamp") -> Column:
    """Hours since the epoch, ``floor(ts / 1h)``, as an int."""
    return F.floor(col_or(ts) / F.lit(HOUR_MS)).cast("int")


def day_of_hour(hour: str | Column = "hourNumber") -> Column:
    """Day bucket of an hour bucket, ``floor(hour / 24)``, as a long."""
    return F.floor(col_or(hour) / F.lit(24)).cast("long")


def day_number(ts: str | Column = "timestamp") -> Column:
    """Days since the epoch, ``floor(ts / 1 day)``, as a long."""
    return F.floor(col_or(ts) / F.lit(DAY_MS)).cast("long")


def date_label(instant_ms: str | Column) -> Column:
    """``dd-MM-yyyy`` label of an instant, always in UTC."""
    return F.date_format(F.date_from_unix_date(day_number(instant_ms).cast("int")), "dd-MM-yyyy")


def date_label_of_day(day: str | Column) -> Column:
    return F.date_format(F.date_from_unix_date(col_or(day).cast("int")), "dd-MM-yyyy")


def row_id(*cols: str | Column) -> Column:
    """Rollup row id: lower-case SHA-256 hex of the fields as text, no separator.

    The missing separator means distinct keys may share an id, so upserts match
    on the key columns and never on this id.
    """
    return F.sha2(F.concat(*[col_or(c).cast("string") for c in cols]), 256)


def is_object_id(c: str | Column, lower_only: bool = False) -> Column:
    """True for exactly 24 hex digits; null input gives false."""
    pattern = "^[0-9a-f]{24}$" if lower_only else "^[0-9a-fA-F]{24}$"
    x = col_or(c)
    return F.coalesce((F.length(x) == 24) & x.rlike(pattern), F.lit(False))


def is_lower_hex(c: str | Column, n: int) -> Column:
    x = col_or(c)
    return F.coalesce((F.length(x) == n) & x.rlike(f"^[0-9a-f]{{{n}}}$"), F.lit(False))


def packed_hex(c: str | Column) -> Column:
    """Binary form of a text, different for different texts: lower-case hex takes half its length.

    Ids and hashed users are long hex texts, which hardly compress. The first byte tells both forms apart.
    """
    x = col_or(c)
    as_hex = F.concat(F.lit(b"\x01"), F.unhex(x))
    return F.when(F.lower(F.hex(F.unhex(x))) == x, as_hex).otherwise(F.concat(F.lit(b"\x00"), F.encode(x, "UTF-8")))


def storage_time_ms(object_id: str | Column = "_id") -> Column:
    """Insertion time encoded in a document id: first 8 hex digits as epoch seconds, in ms."""
    return F.conv(F.substring(col_or(object_id), 1, 8), 16, 10).cast("long") * F.lit(1000)


def stored_within(start_ms: int | None, end_ms: int | None, object_id: str = "_id") -> Column:
    """True for rows stored in ``[start, end)``; None leaves a side open.

    Ids begin with the second of insertion, so their order is that of storage, and the
    comparison with plain text reaches the scan.
    """
    bound = lambda ms: F.lit(f"{-(-ms // 1000):08x}")
    after = F.lit(True) if start_ms is None else F.col(object_id) >= bound(start_ms)
    return after if end_ms is None else after & (F.col(object_id) < bound(end_ms))


def pseudonymise(user_id: str | Column) -> Column:
    """Unsalted md5 hex of the UTF-8 user id, as stored in the session table."""
    return F.md5(col_or(user_id))


def normalise_segments(segments: str | Column) -> Column:
    """Distinct segments in first-seen order (case-sensitive), then the reserved ``all``."""
    return F.array_append(F.array_distinct(col_or(segments)), F.lit("all"))


def epoch_ms(ts: str | Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP column (independent of the session zone)."""
    return F.unix_millis(col_or(ts))


def midnights(first_day: int, last_day: int) -> list[int]:
    """Midnight instants (ms) of the days ``first_day .. last_day`` inclusive."""
    return [d * DAY_MS for d in range(first_day, last_day + 1)]
