-- Stored MAU rows of the project with the most sessions, for every midnight of the span.
WITH top AS (SELECT projectId FROM user_sessions GROUP BY projectId
             ORDER BY count(DISTINCT _id) DESC, projectId LIMIT 1),
d AS (SELECT CAST(20486 + k AS BIGINT) AS dayNumber FROM range(1, 57) t(k))
SELECT s.projectId, strftime(DATE '1970-01-01' + CAST(d.dayNumber AS INTEGER), '%d-%m-%Y') AS date,
       CAST(count(DISTINCT s.userId) AS BIGINT) AS count
FROM d JOIN user_sessions s
  ON s.timestamp BETWEEN d.dayNumber * 86400000 - 2592000000 AND d.dayNumber * 86400000
WHERE s.projectId = (SELECT projectId FROM top)
GROUP BY s.projectId, d.dayNumber
