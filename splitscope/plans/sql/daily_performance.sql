-- Amount per project and action over [T - 1 day, T] for activity of in-range sessions, T = 1771200000000.
WITH s AS (SELECT DISTINCT ON (_id) * FROM user_sessions
           WHERE timestamp BETWEEN 1771200000000 - 86400000 AND 1771200000000),
a AS (SELECT DISTINCT ON (_id) * FROM user_activities
      WHERE timestamp BETWEEN 1771200000000 - 86400000 AND 1771200000000),
n AS (SELECT projectId, CAST(count(*) AS BIGINT) AS numberOfSessions FROM s GROUP BY projectId),
m AS (SELECT s.projectId, a.userAction, sum(CAST(a.amount AS DECIMAL(38, 9))) AS amount
      FROM a JOIN s ON s._id = a.sessionId GROUP BY ALL)
SELECT m.projectId, m.userAction, '16-02-2026' AS date, CAST(m.amount AS DOUBLE) AS amount, n.numberOfSessions,
       sha256('16-02-2026' || m.userAction || m.projectId) AS _id
FROM m JOIN n ON n.projectId = m.projectId
