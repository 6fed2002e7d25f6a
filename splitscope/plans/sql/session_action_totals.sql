-- Amount and activity count per session and action, all distinct stored activity.
WITH a AS (SELECT DISTINCT ON (_id) * FROM user_activities)
SELECT sessionId, userAction, CAST(sum(CAST(amount AS DECIMAL(38, 9))) AS DOUBLE) AS amount,
       CAST(count(*) AS BIGINT) AS events
FROM a GROUP BY sessionId, userAction
