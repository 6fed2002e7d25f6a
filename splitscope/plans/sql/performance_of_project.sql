-- Stored daily performance rows of the project with the most sessions.
WITH d AS (SELECT CAST(20486 + k AS BIGINT) AS dayNumber FROM range(1, 57) t(k)),
s0 AS (SELECT DISTINCT ON (_id) * FROM user_sessions),
a0 AS (SELECT DISTINCT ON (_id) * FROM user_activities),
s AS (SELECT d.dayNumber, s0._id, s0.projectId FROM d JOIN s0
      ON s0.timestamp BETWEEN d.dayNumber * 86400000 - 86400000 AND d.dayNumber * 86400000),
a AS (SELECT d.dayNumber, a0.sessionId, a0.userAction, a0.amount FROM d JOIN a0
      ON a0.timestamp BETWEEN d.dayNumber * 86400000 - 86400000 AND d.dayNumber * 86400000),
n AS (SELECT dayNumber, projectId, CAST(count(*) AS BIGINT) AS numberOfSessions FROM s GROUP BY ALL),
m AS (SELECT s.dayNumber, s.projectId, a.userAction, sum(CAST(a.amount AS DECIMAL(38, 9))) AS amount
      FROM a JOIN s ON s._id = a.sessionId AND s.dayNumber = a.dayNumber GROUP BY ALL),
l AS (SELECT m.*, n.numberOfSessions, strftime(DATE '1970-01-01' + CAST(m.dayNumber AS INTEGER), '%d-%m-%Y') AS date
      FROM m JOIN n ON n.dayNumber = m.dayNumber AND n.projectId = m.projectId),
top AS (SELECT projectId FROM user_sessions GROUP BY projectId ORDER BY count(DISTINCT _id) DESC, projectId LIMIT 1)
SELECT projectId, userAction, date, CAST(amount AS DOUBLE) AS amount, numberOfSessions
FROM l WHERE projectId = (SELECT projectId FROM top)
