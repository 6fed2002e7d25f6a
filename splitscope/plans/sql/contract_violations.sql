-- Stored rows breaking the table contract, with the first broken rule.
WITH s AS (
  SELECT 'user_sessions' AS tableName, _id,
    CASE
      WHEN _id IS NULL THEN 'missing__id' WHEN projectId IS NULL THEN 'missing_projectId'
      WHEN userId IS NULL THEN 'missing_userId' WHEN environment IS NULL THEN 'missing_environment'
      WHEN segments IS NULL THEN 'missing_segments' WHEN timestamp IS NULL THEN 'missing_timestamp'
      WHEN hourNumber IS NULL THEN 'missing_hourNumber'
      WHEN NOT (regexp_full_match(_id, '[0-9a-f]{24}') AND regexp_full_match(projectId, '[0-9a-f]{24}')) THEN 'bad_id'
      WHEN NOT regexp_full_match(userId, '[0-9a-f]{32}') THEN 'bad_userId'
      WHEN environment = '' THEN 'bad_environment'
      WHEN len(segments) = 0 OR list_bool_or(list_transform(segments, lambda x: x IS NULL))
           OR segments[-1] IS DISTINCT FROM 'all'
           OR len(list_filter(segments, lambda x: x = 'all')) <> 1 THEN 'bad_segments'
      WHEN hourNumber <> CAST(floor(timestamp / 3600000) AS BIGINT) THEN 'bad_hour'
    END AS rule
  FROM user_sessions
),
a AS (
  SELECT 'user_activities' AS tableName, _id,
    CASE
      WHEN _id IS NULL THEN 'missing__id' WHEN sessionId IS NULL THEN 'missing_sessionId'
      WHEN userAction IS NULL THEN 'missing_userAction' WHEN amount IS NULL THEN 'missing_amount'
      WHEN NOT (regexp_full_match(_id, '[0-9a-f]{24}') AND regexp_full_match(sessionId, '[0-9a-f]{24}')) THEN 'bad_id'
      WHEN userAction = '' THEN 'bad_userAction'
      WHEN amount = 0 OR isnan(amount) THEN 'bad_amount'
    END AS rule
  FROM user_activities
)
SELECT DISTINCT * FROM s WHERE rule IS NOT NULL
UNION
SELECT DISTINCT * FROM a WHERE rule IS NOT NULL
