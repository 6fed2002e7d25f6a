-- Users exposed to both experiments of a pair within a project.
WITH s AS (SELECT DISTINCT ON (_id) * FROM user_sessions),
e AS (SELECT DISTINCT projectId, _id.experimentName AS experimentName, startTime, endTime FROM experiments),
x AS (
  SELECT s._id AS sessionId, s.projectId, s.environment, s.userId, e.experimentName, e.startTime, e.endTime,
         g.variation, s.hourNumber, s.segments
  FROM s
  JOIN e ON s.projectId = e.projectId AND s.timestamp >= e.startTime
        AND (e.endTime IS NULL OR s.timestamp <= e.endTime)
  JOIN assignments g ON g.projectId = s.projectId AND g.experimentName = e.experimentName
        AND g.userId = s.userId
),
u AS (SELECT DISTINCT projectId, experimentName, userId FROM x)
SELECT a.projectId, a.experimentName AS experimentA, b.experimentName AS experimentB,
       CAST(count(DISTINCT a.userId) AS BIGINT) AS users
FROM u a JOIN u b ON a.projectId = b.projectId AND a.userId = b.userId AND a.experimentName < b.experimentName
GROUP BY ALL
