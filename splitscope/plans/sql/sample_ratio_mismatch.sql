-- Exposed users per variation against an equal split (p-value not stated in SQL).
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
pv AS (SELECT projectId, experimentName, variation, count(DISTINCT userId) AS n FROM x GROUP BY ALL),
t AS (SELECT *, count(*) OVER w AS k, sum(n) OVER w AS total FROM pv WINDOW w AS (PARTITION BY projectId, experimentName))
SELECT projectId, experimentName, CAST(count(*) AS INTEGER) AS variations, CAST(sum(n) AS BIGINT) AS users,
       sum((n - total / k) ^ 2 / (total / k)) AS statistic
FROM t GROUP BY projectId, experimentName
