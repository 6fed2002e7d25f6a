-- Payloads repeated under two or more distinct activity ids.
SELECT sessionId, userAction, amount, timestamp, CAST(count(DISTINCT _id) AS BIGINT) AS copies, min(_id) AS firstId
FROM user_activities
GROUP BY sessionId, userAction, amount, timestamp
HAVING count(DISTINCT _id) >= 2
