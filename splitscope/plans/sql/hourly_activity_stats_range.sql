-- Backfill rollup: sessions in [1769990400000, 1774828799999], their activity up to end + 3h.
WITH s AS (SELECT DISTINCT ON (_id) * FROM user_sessions
           WHERE timestamp BETWEEN 1769990400000 AND 1774828799999),
a AS (SELECT DISTINCT ON (_id) * FROM user_activities
      WHERE timestamp BETWEEN 1769990400000 AND 1774828799999 + 10800000),
e AS (SELECT DISTINCT projectId, _id.experimentName AS experimentName, startTime, endTime FROM experiments),
x AS (
  SELECT s._id AS sessionId, s.projectId, s.environment, e.experimentName, g.variation, s.hourNumber, s.segments
  FROM s
  JOIN e ON s.projectId = e.projectId AND s.timestamp >= e.startTime
        AND (e.endTime IS NULL OR s.timestamp <= e.endTime)
  JOIN assignments g ON g.projectId = s.projectId AND g.experimentName = e.experimentName
        AND g.userId = s.userId
),
t AS (SELECT sessionId, userAction, sum(CAST(amount AS DECIMAL(38, 9))) AS amount FROM a GROUP BY ALL),
u AS (
  SELECT x.projectId, x.environment, x.experimentName, x.variation, unnest(x.segments) AS segment,
         x.hourNumber, t.userAction, t.amount
  FROM x JOIN t ON t.sessionId = x.sessionId
)
SELECT projectId, environment, experimentName, variation, segment, hourNumber, userAction,
       CAST(floor(hourNumber / 24) AS BIGINT) AS dayNumber,
       CAST(count(*) AS BIGINT) AS count,
       CAST(sum(amount) AS DOUBLE) AS amount,
       sha256(projectId || environment || experimentName || variation || segment || CAST(hourNumber AS VARCHAR) || userAction) AS _id
FROM u GROUP BY projectId, environment, experimentName, variation, segment, hourNumber, userAction
