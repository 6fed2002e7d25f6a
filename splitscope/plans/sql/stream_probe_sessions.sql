-- Sessions with more than 100 distinct activities in an epoch-aligned ten-minute window.
WITH a AS (SELECT DISTINCT ON (_id) * FROM user_activities WHERE timestamp IS NOT NULL)
SELECT sessionId, CAST(floor(timestamp / 600000) * 600000 AS BIGINT) AS windowStart, CAST(count(*) AS BIGINT) AS events
FROM a GROUP BY ALL HAVING count(*) > 100
