-- Accepted activity requests (the generated _id is not stated).
WITH r AS (
  SELECT requestId, receivedAt, projectId, body, coalesce(json_type(body) = 'OBJECT', false) AS is_obj FROM (SELECT requestId, receivedAt, projectId, CASE WHEN json_valid(body) THEN body END AS body FROM activity_requests)
),
t AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(body, '$.sessionId') END AS t_sid,
    CASE WHEN is_obj THEN json_type(body, '$.userAction') END AS t_act,
    CASE WHEN is_obj THEN json_type(body, '$.amount') END AS t_amt,
    CASE WHEN is_obj THEN json_type(body, '$.timestamp') END AS t_ts,
    CASE WHEN is_obj THEN json_extract_string(body, '$.sessionId') END AS sid
  FROM r
),
k AS (SELECT DISTINCT _id, projectId FROM user_sessions),
ok AS (
  SELECT t.* FROM t JOIN k ON k._id = lower(t.sid) AND k.projectId = lower(t.projectId)
  WHERE is_obj AND t_sid = 'VARCHAR'
    AND t_act = 'VARCHAR' AND json_extract_string(body, '$.userAction') <> ''
    AND (t_amt IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         OR (t_amt = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.amount'), '[+-]?([0-9]*[.])?[0-9]+')))
    AND (t_ts IS NULL OR t_ts IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         OR (t_ts = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.timestamp'), '[+-]?([0-9]*[.])?[0-9]+')))
    AND coalesce(length(t.projectId) = 24 AND regexp_full_match(t.projectId, '[0-9a-fA-F]{24}'), false)
    AND coalesce(length(sid) = 24 AND regexp_full_match(sid, '[0-9a-fA-F]{24}'), false)
    AND CAST(json_extract_string(body, '$.amount') AS DOUBLE) <> 0
),
v AS (
  SELECT *, CASE WHEN t_ts IS NULL THEN NULL
                 ELSE CAST(trunc(CAST(json_extract_string(body, '$.timestamp') AS DECIMAL(38, 10))) AS BIGINT) END AS given
  FROM ok
)
SELECT requestId, lower(sid) AS sessionId, json_extract_string(body, '$.userAction') AS userAction,
       CAST(json_extract_string(body, '$.amount') AS DOUBLE) AS amount,
       CASE WHEN given IS NULL OR given = 0 THEN epoch_us(receivedAt) // 1000 ELSE given END AS timestamp
FROM v
