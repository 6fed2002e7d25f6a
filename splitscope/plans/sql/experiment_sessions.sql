-- Each distinct session x each distinct live experiment row x each matching assignment row.
WITH s AS (SELECT DISTINCT ON (_id) * FROM user_sessions),
e AS (SELECT DISTINCT projectId, _id.experimentName AS experimentName, startTime, endTime FROM experiments)
SELECT s._id AS sessionId, s.projectId, s.environment, s.userId, e.experimentName, g.variation,
       s.hourNumber, s.segments
FROM s
JOIN e ON s.projectId = e.projectId AND s.timestamp >= e.startTime
      AND (e.endTime IS NULL OR s.timestamp <= e.endTime)
JOIN assignments g ON g.projectId = s.projectId AND g.experimentName = e.experimentName
      AND g.userId = s.userId
