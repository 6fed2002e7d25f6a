-- Users per project by number of active UTC days among the 30 days before 30 Mar 2026 00:00.
WITH d AS (SELECT DISTINCT projectId, userId, CAST(floor(timestamp / 86400000) AS BIGINT) AS day FROM user_sessions),
u AS (SELECT projectId, userId, count(*) AS activeDays FROM d
      WHERE day BETWEEN 1774828800000 // 86400000 - 30 AND 1774828800000 // 86400000 - 1 GROUP BY ALL)
SELECT projectId, CAST(activeDays AS INTEGER) AS activeDays, CAST(count(*) AS BIGINT) AS users FROM u GROUP BY ALL
