-- Exposure keys joined with every matching assignment row, repeats kept.
WITH s AS (SELECT DISTINCT ON (_id) * FROM user_sessions),
e AS (SELECT DISTINCT projectId, _id.experimentName AS experimentName, startTime, endTime FROM experiments),
k AS (
  SELECT DISTINCT s.projectId, e.experimentName, s.userId
  FROM s JOIN e ON s.projectId = e.projectId AND s.timestamp >= e.startTime
        AND (e.endTime IS NULL OR s.timestamp <= e.endTime)
)
SELECT k.projectId, k.experimentName, k.userId, g.variation
FROM k JOIN assignments g ON g.projectId = k.projectId AND g.experimentName = k.experimentName
      AND g.userId = k.userId
