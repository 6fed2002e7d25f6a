-- Distinct (project, experiment, user) over sessions inside a live experiment.
WITH s AS (SELECT DISTINCT ON (_id) * FROM user_sessions),
e AS (SELECT DISTINCT projectId, _id.experimentName AS experimentName, startTime, endTime FROM experiments)
SELECT DISTINCT s.projectId, e.experimentName, s.userId
FROM s JOIN e ON s.projectId = e.projectId AND s.timestamp >= e.startTime
      AND (e.endTime IS NULL OR s.timestamp <= e.endTime)
