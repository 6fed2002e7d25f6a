-- Smallest amount with at least ceil(q n) amounts at or below it, q = 0.5, 0.9, 0.99.
WITH s AS (SELECT DISTINCT _id, projectId FROM user_sessions),
a AS (SELECT DISTINCT ON (_id) * FROM user_activities),
v AS (SELECT s.projectId, a.userAction, a.amount FROM a JOIN s ON s._id = a.sessionId),
h AS (SELECT projectId, userAction, amount, count(*) AS c FROM v GROUP BY ALL),
r AS (SELECT *, sum(c) OVER (PARTITION BY projectId, userAction ORDER BY amount) AS cum,
             sum(c) OVER (PARTITION BY projectId, userAction) AS n FROM h)
SELECT projectId, userAction, CAST(max(n) AS BIGINT) AS n,
       min(amount) FILTER (WHERE cum >= (n * 50 + 99) // 100) AS p50,
       min(amount) FILTER (WHERE cum >= (n * 90 + 99) // 100) AS p90,
       min(amount) FILTER (WHERE cum >= (n * 99 + 99) // 100) AS p99
FROM r GROUP BY ALL
