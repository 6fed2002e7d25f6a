-- Active, first-time and returning users per project and day.
WITH p AS (SELECT DISTINCT projectId, userId, CAST(floor(timestamp / 86400000) AS BIGINT) AS day FROM user_sessions),
f AS (SELECT projectId, userId, min(day) AS firstDay FROM p GROUP BY ALL)
SELECT p.projectId, p.day, CAST(count(*) AS BIGINT) AS active,
       CAST(count(*) FILTER (WHERE p.day = f.firstDay) AS BIGINT) AS new,
       CAST(count(*) FILTER (WHERE p.day <> f.firstDay) AS BIGINT) AS returning
FROM p JOIN f ON p.projectId = f.projectId AND p.userId = f.userId
GROUP BY p.projectId, p.day
