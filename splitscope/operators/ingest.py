"""Validation of raw ingest requests: split into accepted rows and rejected requests.

Bodies are parsed once into a VARIANT, which keeps JSON types intact (a number
stays a number, so ``{"userId": 5}`` is rejected rather than coerced to "5").
Every check is a column expression; one projection computes the first failing
``reason`` in the service's order and two filters split the rows. The only
shuffle is the session-ownership lookup of activity requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitscope.functions.columns import (
    epoch_ms,
    hour_number,
    is_object_id,
    normalise_segments,
    pseudonymise,
)

# A decimal number as text: optional sign, digits, optional fraction ("12", "-3.5", ".5").
DECIMAL_TEXT = r"^[+-]?([0-9]*[.])?[0-9]+$"
# Variant types that are JSON numbers.
NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
# Fields an activity request defines; anything else in the body is kept as extra client data.
ACTIVITY_FIELDS = ("sessionId", "userAction", "amount", "timestamp")


def _vtype(field: str) -> Column:
    """JSON type of a top-level body field: null when absent, ``VOID`` for a JSON null."""
    return F.expr(f"schema_of_variant(variant_get(_body, '$.{field}'))")


def _is_number(field: str) -> Column:
    t = _vtype(field)
    return t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL")


def _is_string(field: str) -> Column:
    return F.coalesce(_vtype(field) == "STRING", F.lit(False))


def _text(field: str) -> Column:
    return F.expr(f"variant_get(_body, '$.{field}', 'string')")


def _non_empty_string(field: str) -> Column:
    return _is_string(field) & (_text(field) != "")


def _numeric(field: str) -> Column:
    """True for a JSON number or a string holding a decimal number."""
    return F.coalesce(_is_number(field) | (_is_string(field) & _text(field).rlike(DECIMAL_TEXT)), F.lit(False))


def _decimal_value(field: str) -> Column:
    as_number = F.expr(f"try_variant_get(_body, '$.{field}', 'decimal(38,10)')")
    as_text = F.expr(f"try_cast(variant_get(_body, '$.{field}', 'string') AS decimal(38,10))")
    return F.when(_is_number(field), as_number).otherwise(as_text)


def _with_body(requests: DataFrame) -> DataFrame:
    # As in the clients' own JSON readers, the last value of a repeated key counts.
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return requests.withColumn("_body", F.expr("try_parse_json(body)"))


def _is_object() -> Column:
    return F.coalesce(F.expr("schema_of_variant(_body)").startswith("OBJECT"), F.lit(False))


def _instant(field: str) -> Column:
    """The request's instant: the integer part of the given value, or arrival time when absent or zero."""
    given = F.col(f"_int_{field}")
    return F.when(given.isNull() | (given == 0), epoch_ms("receivedAt")).otherwise(given)


def _new_object_id() -> Column:
    """24 lower-case hex digits: arrival second, then the request id, so ids never repeat."""
    seconds = F.lpad(F.lower(F.hex(F.unix_seconds(F.col("receivedAt")))), 8, "0")
    serial = F.lpad(F.lower(F.hex(F.col("requestId"))), 16, "0")
    return F.concat(seconds, serial)


def _timestamp_columns(df: DataFrame) -> DataFrame:
    """The given timestamp as a decimal and its integer part (towards zero) as a long."""
    df = df.withColumn("_dec_timestamp", _decimal_value("timestamp"))
    return df.withColumn("_int_timestamp", F.expr("try_cast(_dec_timestamp AS BIGINT)"))


def _bad_timestamp() -> Column:
    present = _vtype("timestamp").isNotNull()
    fits = F.col("_dec_timestamp").isNull() | F.col("_int_timestamp").isNotNull()
    return present & ~(_numeric("timestamp") & F.col("_dec_timestamp").isNotNull() & fits)


def session_reasons(requests: DataFrame) -> DataFrame:
    """Adds ``reason`` (null when accepted) to raw session requests, first failing check first."""
    df = _timestamp_columns(_with_body(requests))
    segments = F.expr("try_variant_get(_body, '$.segments', 'array<variant>')")
    df = df.withColumn("_segments_v", segments)
    all_strings = F.forall("_segments_v", lambda e: F.coalesce(F.schema_of_variant(e) == "STRING", F.lit(False)))
    segments_ok = F.coalesce(_vtype("segments").startswith("ARRAY") & all_strings, F.lit(False))
    df = df.withColumn("_segments", F.expr("try_variant_get(_body, '$.segments', 'array<string>')"))
    reserved = F.coalesce(F.exists("_segments", lambda s: F.lower(s) == "all"), F.lit(False))
    reason = (
        F.when(~_is_object(), "invalid_body")
        .when(~_non_empty_string("userId"), "invalid_userId")
        .when(~_non_empty_string("environment"), "invalid_environment")
        .when(~segments_ok, "invalid_segments")
        .when(_bad_timestamp(), "invalid_timestamp")
        .when(~is_object_id("projectId"), "invalid_projectId")
        .when(reserved, "reserved_segment")
    )
    return df.withColumn("reason", reason)


def accepted_sessions(checked: DataFrame) -> DataFrame:
    """Normalised, pseudonymised sessions of the accepted requests."""
    ok = checked.where(F.col("reason").isNull())
    ts = _instant("timestamp")
    return ok.select(
        "requestId",
        _new_object_id().alias("_id"),
        F.lower("projectId").alias("projectId"),
        pseudonymise(_text("userId")).alias("userId"),
        _text("environment").alias("environment"),
        normalise_segments("_segments").alias("segments"),
        ts.alias("timestamp"),
        hour_number(ts).alias("hourNumber"),
    )


def rejected(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select("requestId", "reason")


def ingest_sessions(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw session requests -> (accepted sessions, rejected requests with reason)."""
    checked = session_reasons(requests)
    return accepted_sessions(checked), rejected(checked)


def named_sessions(requests: DataFrame) -> DataFrame:
    """Distinct session ids (column ``_id``) that activity requests name, lower-cased."""
    body = _with_body(requests)
    return body.where(_is_string("sessionId")).select(F.lower(_text("sessionId")).alias("_id")).distinct()


def _session_keys(sessions: DataFrame) -> DataFrame:
    return sessions.select(F.col("_id").alias("_sid"), F.col("projectId").alias("_pid")).distinct()


def _owned(df: DataFrame, sessions: DataFrame) -> DataFrame:
    """Flags requests whose lower-cased session id names a stored session of the lower-cased project."""
    keys = _session_keys(sessions).withColumn("_known", F.lit(True))
    probe = df.withColumn("_sid", F.lower(F.col("_session_text"))).withColumn("_pid", F.lower(F.col("projectId")))
    joined = probe.join(keys, ["_sid", "_pid"], "left")
    return joined.withColumn("_known", F.coalesce(F.col("_known"), F.lit(False))).drop("_sid", "_pid")


def activity_reasons(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Adds ``reason`` (null when accepted) to raw activity requests, first failing check first."""
    df = _timestamp_columns(_with_body(requests))
    df = df.withColumn("_session_text", F.when(_is_string("sessionId"), _text("sessionId")))
    amount_number = F.expr("try_variant_get(_body, '$.amount', 'double')")
    amount_text = F.expr("try_cast(variant_get(_body, '$.amount', 'string') AS double)")
    df = df.withColumn("_amount", F.when(_is_number("amount"), amount_number).otherwise(amount_text))
    df = _owned(df, sessions)
    reason = (
        F.when(~_is_object(), "invalid_body")
        .when(~_is_string("sessionId"), "invalid_sessionId")
        .when(~_non_empty_string("userAction"), "invalid_userAction")
        .when(~_numeric("amount") | F.col("_amount").isNull(), "invalid_amount")
        .when(_bad_timestamp(), "invalid_timestamp")
        .when(~is_object_id("projectId"), "invalid_projectId")
        .when(~is_object_id("_session_text"), "invalid_sessionId")
        .when(~F.col("_known"), "unknown_session")
        .when(F.col("_amount") == 0, "missing_amount")
    )
    return df.withColumn("reason", reason)


def accepted_activities(checked: DataFrame, with_extra: bool = False) -> DataFrame:
    """Accepted activities; with ``with_extra`` the other body fields ride along as JSON text."""
    ok = checked.where(F.col("reason").isNull())
    ts = _instant("timestamp")
    cols = [
        "requestId",
        _new_object_id().alias("_id"),
        F.lower("_session_text").alias("sessionId"),
        _text("userAction").alias("userAction"),
        F.col("_amount").alias("amount"),
        ts.alias("timestamp"),
    ]
    if with_extra:
        fields = F.expr("try_variant_get(_body, '$', 'map<string,variant>')")
        others = F.map_filter(fields, lambda k, v: ~k.isin(*ACTIVITY_FIELDS))
        cols.append(F.when(F.size(others) > 0, F.to_json(others)).alias("extra"))
    return ok.select(*cols)


def ingest_activities(requests: DataFrame, sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw activity requests -> (accepted activities, rejected requests with reason)."""
    checked = activity_reasons(requests, sessions)
    return accepted_activities(checked), rejected(checked)


def session_validity(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per activity request: its string session id (else null) and whether the request's project owns it."""
    df = _with_body(requests)
    df = df.withColumn("_session_text", F.when(_is_string("sessionId"), _text("sessionId")))
    df = _owned(df, sessions)
    valid = is_object_id("_session_text") & is_object_id("projectId") & F.col("_known")
    return df.select("requestId", F.col("_session_text").alias("sessionId"), valid.alias("valid"))
