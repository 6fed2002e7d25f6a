-- Distinct stored activities with client time in [1770940800000, 1771038000000].
SELECT DISTINCT _id, sessionId, userAction, amount, timestamp
FROM user_activities WHERE timestamp BETWEEN 1770940800000 AND 1771038000000
