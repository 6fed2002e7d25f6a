-- Exposed sessions per experiment and environment, and those without an assignment.
WITH s AS (SELECT DISTINCT ON (_id) * FROM user_sessions),
e AS (SELECT DISTINCT projectId, _id.experimentName AS experimentName, startTime, endTime FROM experiments),
x AS (
  SELECT DISTINCT s._id AS sessionId, s.projectId, e.experimentName, s.environment, s.userId
  FROM s JOIN e ON s.projectId = e.projectId AND s.timestamp >= e.startTime
        AND (e.endTime IS NULL OR s.timestamp <= e.endTime)
),
k AS (SELECT DISTINCT projectId, experimentName, userId FROM assignments),
f AS (
  SELECT x.*, k.userId IS NULL AS missing
  FROM x LEFT JOIN k ON k.projectId = x.projectId AND k.experimentName = x.experimentName AND k.userId = x.userId
)
SELECT projectId, experimentName, environment,
       CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE missing) AS BIGINT) AS unassigned,
       CAST(count(DISTINCT userId) FILTER (WHERE missing) AS BIGINT) AS users_unassigned
FROM f GROUP BY ALL
