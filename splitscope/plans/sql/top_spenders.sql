-- Ten users per project with the highest total amount of 'buy'.
WITH s AS (SELECT DISTINCT _id, projectId, userId FROM user_sessions),
a AS (SELECT DISTINCT ON (_id) * FROM user_activities WHERE userAction = 'buy'),
t AS (SELECT s.projectId, s.userId, CAST(sum(CAST(a.amount AS DECIMAL(38, 9))) AS DOUBLE) AS total
      FROM a JOIN s ON s._id = a.sessionId GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY projectId ORDER BY total DESC, userId) AS rank FROM t)
SELECT projectId, CAST(rank AS INTEGER) AS rank, userId, total FROM r WHERE rank <= 10
