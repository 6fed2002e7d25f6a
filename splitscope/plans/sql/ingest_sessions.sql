-- Accepted session requests, normalised (the generated _id is not stated).
WITH r AS (
  SELECT requestId, receivedAt, projectId, body, coalesce(json_type(body) = 'OBJECT', false) AS is_obj FROM (SELECT requestId, receivedAt, projectId, CASE WHEN json_valid(body) THEN body END AS body FROM session_requests)
),
t AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(body, '$.userId') END AS t_user,
    CASE WHEN is_obj THEN json_type(body, '$.environment') END AS t_env,
    CASE WHEN is_obj THEN json_type(body, '$.segments') END AS t_seg,
    CASE WHEN is_obj THEN json_type(body, '$.timestamp') END AS t_ts,
    CASE WHEN is_obj AND json_type(body, '$.segments') = 'ARRAY'
         THEN CAST(json_extract(body, '$.segments[*]') AS JSON[]) END AS segs
  FROM r
),
ok AS (
  SELECT * FROM t
  WHERE is_obj
    AND t_user = 'VARCHAR' AND json_extract_string(body, '$.userId') <> ''
    AND t_env = 'VARCHAR' AND json_extract_string(body, '$.environment') <> ''
    AND t_seg = 'ARRAY' AND coalesce(list_bool_and(list_transform(segs, lambda x: json_type(x) = 'VARCHAR')), true)
    AND (t_ts IS NULL OR t_ts IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         OR (t_ts = 'VARCHAR' AND regexp_full_match(json_extract_string(body, '$.timestamp'), '[+-]?([0-9]*[.])?[0-9]+')))
    AND coalesce(length(projectId) = 24 AND regexp_full_match(projectId, '[0-9a-fA-F]{24}'), false)
    AND NOT coalesce(list_bool_or(list_transform(segs, lambda x: lower(json_extract_string(x, '$')) = 'all')), false)
),
v AS (
  SELECT *,
    list_transform(segs, lambda x: json_extract_string(x, '$')) AS names,
    CASE WHEN t_ts IS NULL THEN NULL
         ELSE CAST(trunc(CAST(json_extract_string(body, '$.timestamp') AS DECIMAL(38, 10))) AS BIGINT) END AS given
  FROM ok
),
w AS (
  SELECT *, CASE WHEN given IS NULL OR given = 0 THEN epoch_us(receivedAt) // 1000 ELSE given END AS ts
  FROM v
)
SELECT requestId, lower(projectId) AS projectId, md5(json_extract_string(body, '$.userId')) AS userId,
       json_extract_string(body, '$.environment') AS environment,
       list_append(list_filter(names, lambda x, i: list_position(names, x) = i), 'all') AS segments,
       ts AS timestamp, CAST(floor(ts / 3600000) AS INTEGER) AS hourNumber
FROM w
