-- Amount per exposed user for each variation, environment and action.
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
a AS (SELECT DISTINCT ON (_id) * FROM user_activities),
t AS (
  SELECT a.sessionId, a.userAction, sum(CAST(a.amount AS DECIMAL(38, 9))) AS amount
  FROM a JOIN s ON s._id = a.sessionId
  WHERE a.timestamp IS NOT NULL AND a.timestamp >= CAST(s.hourNumber AS BIGINT) * 3600000
    AND a.timestamp < CAST(s.hourNumber AS BIGINT) * 3600000 + 14400000
  GROUP BY ALL
),
u AS (SELECT projectId, environment, experimentName, variation, CAST(count(DISTINCT userId) AS BIGINT) AS users FROM x GROUP BY ALL),
m AS (SELECT x.projectId, x.environment, x.experimentName, x.variation, t.userAction, sum(t.amount) AS amount
      FROM x JOIN t ON t.sessionId = x.sessionId GROUP BY ALL)
SELECT m.projectId, m.environment, m.experimentName, m.variation, m.userAction, u.users,
       CAST(m.amount AS DOUBLE) AS amount, CAST(m.amount AS DOUBLE) / u.users AS perUser
FROM m JOIN u USING (projectId, environment, experimentName, variation)
