-- Always-valid p-value per day of each variation's buy conversion against control (mixture SPRT, tau = 0.05).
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
s AS (SELECT projectId, environment, experimentName, variation, dayNumber, CAST(sum(count) AS BIGINT) AS sessions
      FROM ss WHERE segment = 'all' GROUP BY ALL),
c AS (SELECT projectId, environment, experimentName, variation, dayNumber, CAST(sum(count) AS BIGINT) AS converting
      FROM sa WHERE segment = 'all' AND userAction = 'buy' GROUP BY ALL),
daily AS (SELECT s.projectId, s.environment, s.experimentName, s.variation, s.dayNumber, s.sessions,
       coalesce(c.converting, 0) AS converting, CAST(coalesce(c.converting, 0) AS DOUBLE) / s.sessions AS rate
FROM s LEFT JOIN c USING (projectId, environment, experimentName, variation, dayNumber)),
k AS (SELECT DISTINCT projectId, environment, experimentName FROM daily),
days AS (SELECT DISTINCT projectId, environment, experimentName, dayNumber FROM daily),
vars AS (SELECT DISTINCT projectId, environment, experimentName, variation FROM daily),
grid AS (
  SELECT d.projectId, d.environment, d.experimentName, v.variation, d.dayNumber,
         coalesce(x.sessions, 0) AS sessions, coalesce(x.converting, 0) AS converting
  FROM days d JOIN vars v USING (projectId, environment, experimentName)
  LEFT JOIN daily x USING (projectId, environment, experimentName, variation, dayNumber)
),
cum AS (
  SELECT projectId, environment, experimentName, variation, dayNumber,
         CAST(sum(sessions) OVER w AS BIGINT) AS sessions, CAST(sum(converting) OVER w AS BIGINT) AS converting
  FROM grid WINDOW w AS (PARTITION BY projectId, environment, experimentName, variation ORDER BY dayNumber)
),
pairs AS (
  SELECT t.*, b.sessions AS baselineSessions, b.converting AS baselineConverting,
         CASE WHEN t.sessions > 0 THEN CAST(t.converting AS DOUBLE) / t.sessions END AS r,
         CASE WHEN b.sessions > 0 THEN CAST(b.converting AS DOUBLE) / b.sessions END AS br
  FROM cum t JOIN cum b USING (projectId, environment, experimentName, dayNumber)
  WHERE b.variation = 'control' AND t.variation <> 'control'
),
v AS (SELECT *, r * (1 - r) / sessions + br * (1 - br) / baselineSessions AS var, r - br AS difference FROM pairs),
p AS (
  SELECT *, CASE WHEN var > 0 THEN least(1.0, exp(-(0.5 * ln(var / (var + 0.0025)) + difference * difference * 0.0025 / (2 * var * (var + 0.0025)))))
                 ELSE 1.0 END AS dp
  FROM v
)
SELECT projectId, environment, experimentName, variation, dayNumber, sessions, converting, baselineSessions,
       baselineConverting, difference,
       min(dp) OVER (PARTITION BY projectId, environment, experimentName, variation ORDER BY dayNumber) AS pValue
FROM p
