-- Users per project and first-seen day, and those seen again 1, 7 and 28 days later.
WITH p AS (SELECT DISTINCT projectId, userId, CAST(floor(timestamp / 86400000) AS BIGINT) AS day FROM user_sessions),
f AS (SELECT projectId, userId, min(day) AS firstDay FROM p GROUP BY ALL)
SELECT f.projectId, f.firstDay, CAST(count(DISTINCT f.userId) AS BIGINT) AS cohort,
       CAST(count(DISTINCT f.userId) FILTER (WHERE p.day = f.firstDay + 1) AS BIGINT) AS d1,
       CAST(count(DISTINCT f.userId) FILTER (WHERE p.day = f.firstDay + 7) AS BIGINT) AS d7,
       CAST(count(DISTINCT f.userId) FILTER (WHERE p.day = f.firstDay + 28) AS BIGINT) AS d28
FROM f JOIN p ON p.projectId = f.projectId AND p.userId = f.userId
GROUP BY f.projectId, f.firstDay
