-- Activities whose session id matches no stored session, per session id.
SELECT sessionId, CAST(count(DISTINCT _id) AS BIGINT) AS activities, min(timestamp) AS firstTime, max(timestamp) AS lastTime
FROM user_activities a
WHERE NOT EXISTS (SELECT 1 FROM user_sessions s WHERE s._id = a.sessionId)
GROUP BY sessionId
