-- Converting share and amount per session for each cell and action.
WITH ss AS (WITH s AS (SELECT DISTINCT ON (_id) * FROM user_sessions),
e AS (SELECT DISTINCT projectId, _id.experimentName AS experimentName, startTime, endTime FROM experiments),
x AS (
  SELECT s.projectId, s.environment, e.experimentName, g.variation, s.hourNumber, s.segments
  FROM s
  JOIN e ON s.projectId = e.projectId AND s.timestamp >= e.startTime
        AND (e.endTime IS NULL OR s.timestamp <= e.endTime)
  JOIN assignments g ON g.projectId = s.projectId AND g.experimentName = e.experimentName
        AND g.userId = s.userId
),
u AS (SELECT projectId, environment, experimentName, variation, unnest(segments) AS segment, hourNumber FROM x)
SELECT projectId, environment, experimentName, variation, segment, hourNumber,
       CAST(floor(hourNumber / 24) AS BIGINT) AS dayNumber,
       CAST(count(*) AS BIGINT) AS count,
       sha256(projectId || environment || experimentName || variation || segment || CAST(hourNumber AS VARCHAR)) AS _id
FROM u GROUP BY projectId, environment, experimentName, variation, segment, hourNumber),
sa AS (WITH s AS (SELECT DISTINCT ON (_id) * FROM user_sessions),
a AS (SELECT DISTINCT ON (_id) * FROM user_activities),
e AS (SELECT DISTINCT projectId, _id.experimentName AS experimentName, startTime, endTime FROM experiments),
x AS (
  SELECT s._id AS sessionId, s.projectId, s.environment, e.experimentName, g.variation, s.hourNumber, s.segments
  FROM s
  JOIN e ON s.projectId = e.projectId AND s.timestamp >= e.startTime
        AND (e.endTime IS NULL OR s.timestamp <= e.endTime)
  JOIN assignments g ON g.projectId = s.projectId AND g.experimentName = e.experimentName
        AND g.userId = s.userId
),
t AS (
  SELECT a.sessionId, a.userAction, sum(CAST(a.amount AS DECIMAL(38, 9))) AS amount
  FROM a JOIN s ON s._id = a.sessionId
  WHERE a.timestamp IS NOT NULL
    AND a.timestamp >= CAST(s.hourNumber AS BIGINT) * 3600000
    AND a.timestamp < CAST(s.hourNumber AS BIGINT) * 3600000 + 14400000
  GROUP BY a.sessionId, a.userAction
),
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
FROM u GROUP BY projectId, environment, experimentName, variation, segment, hourNumber, userAction),
cs AS (SELECT projectId, environment, experimentName, variation, segment, CAST(sum(count) AS BIGINT) AS sessions FROM ss GROUP BY ALL),
ca AS (SELECT projectId, environment, experimentName, variation, segment, userAction, CAST(sum(count) AS BIGINT) AS count, CAST(sum(CAST(amount AS DECIMAL(38, 9))) AS DOUBLE) AS amount FROM sa GROUP BY ALL),
totals AS (
  SELECT projectId, environment, experimentName, variation, segment, CAST(NULL AS VARCHAR) AS userAction, sessions, CAST(NULL AS BIGINT) AS count, CAST(NULL AS DOUBLE) AS amount FROM cs
  UNION ALL
  SELECT ca.projectId, ca.environment, ca.experimentName, ca.variation, ca.segment, ca.userAction, cs.sessions, ca.count, ca.amount
  FROM ca JOIN cs USING (projectId, environment, experimentName, variation, segment)
)
SELECT projectId, environment, experimentName, variation, segment, userAction, sessions, count AS converting, CAST(count AS DOUBLE) / sessions AS rate,
       amount / sessions AS amountPerSession
FROM totals WHERE userAction IS NOT NULL
