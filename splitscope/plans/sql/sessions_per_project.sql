-- Distinct sessions per project within [T - 1 day, T], T = 1771200000000.
SELECT projectId, CAST(count(DISTINCT _id) AS BIGINT) AS numberOfSessions
FROM user_sessions WHERE timestamp BETWEEN 1771200000000 - 86400000 AND 1771200000000
GROUP BY projectId
