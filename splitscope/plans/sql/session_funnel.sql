-- Sessions per project reaching view, then click, then buy in time order.
WITH s AS (SELECT DISTINCT _id, projectId FROM user_sessions),
a AS (SELECT DISTINCT sessionId, userAction, timestamp FROM user_activities WHERE timestamp IS NOT NULL),
r1 AS (SELECT sessionId, min(timestamp) AS t FROM a WHERE userAction = 'view' GROUP BY ALL),
r2 AS (SELECT a.sessionId, min(a.timestamp) AS t FROM a JOIN r1 ON r1.sessionId = a.sessionId
       WHERE a.userAction = 'click' AND a.timestamp >= r1.t GROUP BY ALL),
r3 AS (SELECT a.sessionId, min(a.timestamp) AS t FROM a JOIN r2 ON r2.sessionId = a.sessionId
       WHERE a.userAction = 'buy' AND a.timestamp >= r2.t GROUP BY ALL),
r AS (SELECT sessionId, 1 AS step, 'view' AS action FROM r1
      UNION ALL SELECT sessionId, 2, 'click' FROM r2 UNION ALL SELECT sessionId, 3, 'buy' FROM r3)
SELECT s.projectId, CAST(r.step AS INTEGER) AS step, r.action, CAST(count(DISTINCT r.sessionId) AS BIGINT) AS sessions
FROM r JOIN s ON s._id = r.sessionId GROUP BY ALL
