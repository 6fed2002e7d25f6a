-- Rejected session requests with the first failing check, using DuckDB's JSON type inspection.
WITH r AS (
  SELECT requestId, projectId, body, coalesce(json_type(body) = 'OBJECT', false) AS is_obj FROM (SELECT requestId, projectId, CASE WHEN json_valid(body) THEN body END AS body FROM session_requests)
),
t AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(body, '$.userId') END AS t_user,
    CASE WHEN is_obj THEN json_type(body, '$.environment') END AS t_env,
    CASE WHEN is_obj THEN json_type(body, '$.segments') END AS t_seg,
    CASE WHEN is_obj THEN json_type(body, '$.timestamp') END AS t_ts
  FROM r
),
c AS (
  SELECT requestId,
    CASE
      WHEN NOT is_obj THEN 'invalid_body'
      WHEN t_user IS DISTINCT FROM 'VARCHAR' OR json_extract_string(body, '$.userId') = '' THEN 'invalid_userId'
      WHEN t_env IS DISTINCT FROM 'VARCHAR' OR json_extract_string(body, '$.environment') = '' THEN 'invalid_environment'
      WHEN t_seg IS DISTINCT FROM 'ARRAY'
        OR NOT coalesce(list_bool_and(list_transform(CAST(json_extract(body, '$.segments[*]') AS JSON[]), lambda x: json_type(x) = 'VARCHAR')), true)
        THEN 'invalid_segments'
      WHEN t_ts IS NOT NULL AND NOT (
        t_ts IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR (t_ts = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.timestamp'), '[+-]?([0-9]*[.])?[0-9]+')))
        THEN 'invalid_timestamp'
      WHEN NOT coalesce(length(projectId) = 24 AND regexp_full_match(projectId, '[0-9a-fA-F]{24}'), false) THEN 'invalid_projectId'
      WHEN coalesce(list_bool_or(list_transform(CAST(json_extract(body, '$.segments[*]') AS JSON[]), lambda x: lower(json_extract_string(x, '$')) = 'all')), false)
        THEN 'reserved_segment'
    END AS reason
  FROM t
)
SELECT requestId, reason FROM c WHERE reason IS NOT NULL
