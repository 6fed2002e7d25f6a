-- Whether each activity request's string session id names a stored session of its project.
WITH r AS (
  SELECT requestId, projectId,
         CASE WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.sessionId') = 'VARCHAR'
              THEN json_extract_string(body, '$.sessionId') END AS sessionId
  FROM (SELECT requestId, projectId, CASE WHEN json_valid(body) THEN body END AS body FROM activity_requests)
),
k AS (SELECT DISTINCT _id, projectId FROM user_sessions)
SELECT r.requestId, r.sessionId,
       coalesce(length(r.sessionId) = 24 AND regexp_full_match(r.sessionId, '[0-9a-fA-F]{24}')
                AND length(r.projectId) = 24 AND regexp_full_match(r.projectId, '[0-9a-fA-F]{24}')
                AND k._id IS NOT NULL, false) AS valid
FROM r LEFT JOIN k ON k._id = lower(r.sessionId) AND k.projectId = lower(r.projectId)
