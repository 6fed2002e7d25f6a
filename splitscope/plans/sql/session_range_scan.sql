-- Distinct stored sessions with client time in [1770940800000, 1771027199999].
SELECT DISTINCT _id, projectId, userId, environment, segments, timestamp, hourNumber
FROM user_sessions WHERE timestamp BETWEEN 1770940800000 AND 1771027199999
