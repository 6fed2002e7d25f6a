-- Weekly cohorts from Monday 2 Feb 2026: amount of 'buy' by weeks since first seen, and cumulative amount per cohort user.
WITH s AS (SELECT DISTINCT ON (_id) * FROM user_sessions),
a AS (SELECT DISTINCT ON (_id) * FROM user_activities WHERE userAction = 'buy'),
w AS (SELECT _id, projectId, userId, CAST(floor((timestamp - 1769990400000) / 604800000) AS BIGINT) AS week FROM s),
f AS (SELECT projectId, userId, min(week) AS cohortWeek FROM w GROUP BY ALL),
c AS (SELECT projectId, cohortWeek, CAST(count(*) AS BIGINT) AS cohort FROM f GROUP BY ALL),
uw AS (SELECT w.projectId, w.userId, w.week, sum(CAST(a.amount AS DECIMAL(38, 9))) AS amount
       FROM a JOIN w ON w._id = a.sessionId GROUP BY ALL),
cells AS (SELECT f.projectId, f.cohortWeek, uw.week - f.cohortWeek AS "offset", sum(uw.amount) AS amount,
                 CAST(count(*) AS BIGINT) AS payers
          FROM uw JOIN f USING (projectId, userId) GROUP BY ALL)
SELECT cells.projectId, cells.cohortWeek, cells."offset", c.cohort, cells.payers, CAST(cells.amount AS DOUBLE) AS amount,
       CAST(sum(cells.amount) OVER (PARTITION BY cells.projectId, cells.cohortWeek ORDER BY cells."offset") AS DOUBLE) / c.cohort AS cumulativePerUser
FROM cells JOIN c USING (projectId, cohortWeek)
