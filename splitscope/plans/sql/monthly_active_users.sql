-- Exact distinct users per project over [T - 30 days, T], T = 1774828800000 (30-03-2026).
SELECT projectId, '30-03-2026' AS date, CAST(count(DISTINCT userId) AS BIGINT) AS count,
       sha256('30-03-2026' || projectId) AS _id
FROM user_sessions
WHERE timestamp BETWEEN 1774828800000 - 2592000000 AND 1774828800000
GROUP BY projectId
