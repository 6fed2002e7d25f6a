-- Weekly cohorts from Monday 2 Feb 2026: active users per weeks since the first week.
WITH p AS (SELECT DISTINCT projectId, userId,
                  CAST(floor((timestamp - 1769990400000) / 604800000) AS BIGINT) AS week FROM user_sessions),
f AS (SELECT projectId, userId, min(week) AS cohortWeek FROM p GROUP BY ALL),
c AS (SELECT projectId, cohortWeek, CAST(count(*) AS BIGINT) AS cohort FROM f GROUP BY ALL)
SELECT f.projectId, f.cohortWeek, p.week - f.cohortWeek AS "offset", c.cohort,
       CAST(count(DISTINCT f.userId) AS BIGINT) AS active
FROM f JOIN p ON p.projectId = f.projectId AND p.userId = f.userId
JOIN c ON c.projectId = f.projectId AND c.cohortWeek = f.cohortWeek
GROUP BY f.projectId, f.cohortWeek, p.week - f.cohortWeek, c.cohort
