-- CUPED-adjusted amount per user: post-period amount adjusted by the 14 days before the start.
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
a AS (SELECT DISTINCT ON (_id) * FROM user_activities WHERE timestamp IS NOT NULL),
ua AS (SELECT s.projectId, s.userId, a.timestamp, a.amount FROM a JOIN s ON s._id = a.sessionId),
units AS (SELECT DISTINCT projectId, experimentName, startTime, endTime, userId, variation FROM x),
xy AS (
  SELECT un.projectId, un.experimentName, un.startTime, un.endTime, un.userId, un.variation,
         coalesce(sum(ua.amount) FILTER (WHERE ua.timestamp >= un.startTime - 1209600000 AND ua.timestamp < un.startTime), 0) AS x,
         coalesce(sum(ua.amount) FILTER (WHERE ua.timestamp >= un.startTime AND (un.endTime IS NULL OR ua.timestamp <= un.endTime)), 0) AS y
  FROM units un LEFT JOIN ua ON ua.projectId = un.projectId AND ua.userId = un.userId
  GROUP BY ALL
),
th AS (SELECT projectId, experimentName,
              CASE WHEN var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) ELSE 0 END AS theta, avg(x) AS mx
       FROM xy GROUP BY ALL)
SELECT xy.projectId, xy.experimentName, xy.variation, CAST(count(*) AS BIGINT) AS users, avg(y) AS meanY,
       avg(y - th.theta * (x - th.mx)) AS adjusted
FROM xy JOIN th USING (projectId, experimentName)
GROUP BY ALL
