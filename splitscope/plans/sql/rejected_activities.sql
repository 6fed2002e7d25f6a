-- Rejected activity requests with the first failing check.
WITH r AS (
  SELECT requestId, projectId, body, coalesce(json_type(body) = 'OBJECT', false) AS is_obj FROM (SELECT requestId, projectId, CASE WHEN json_valid(body) THEN body END AS body FROM activity_requests)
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
c AS (
  SELECT t.requestId,
    CASE
      WHEN NOT is_obj THEN 'invalid_body'
      WHEN t_sid IS DISTINCT FROM 'VARCHAR' THEN 'invalid_sessionId'
      WHEN t_act IS DISTINCT FROM 'VARCHAR' OR json_extract_string(body, '$.userAction') = '' THEN 'invalid_userAction'
      WHEN NOT (t_amt IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                OR (t_amt = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.amount'), '[+-]?([0-9]*[.])?[0-9]+')))
           OR t_amt IS NULL THEN 'invalid_amount'
      WHEN t_ts IS NOT NULL AND NOT (
        t_ts IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR (t_ts = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.timestamp'), '[+-]?([0-9]*[.])?[0-9]+')))
        THEN 'invalid_timestamp'
      WHEN NOT coalesce(length(t.projectId) = 24 AND regexp_full_match(t.projectId, '[0-9a-fA-F]{24}'), false) THEN 'invalid_projectId'
      WHEN NOT coalesce(length(sid) = 24 AND regexp_full_match(sid, '[0-9a-fA-F]{24}'), false) THEN 'invalid_sessionId'
      WHEN k._id IS NULL THEN 'unknown_session'
      WHEN CAST(json_extract_string(body, '$.amount') AS DOUBLE) = 0 THEN 'missing_amount'
    END AS reason
  FROM t LEFT JOIN k ON k._id = lower(t.sid) AND k.projectId = lower(t.projectId)
)
SELECT requestId, reason FROM c WHERE reason IS NOT NULL
