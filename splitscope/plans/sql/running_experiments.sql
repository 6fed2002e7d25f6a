-- Experiments live at any instant of [1771200000000, 1771203599999].
SELECT DISTINCT projectId, _id.experimentName AS experimentName, startTime, endTime
FROM experiments
WHERE startTime <= 1771203599999 AND (endTime IS NULL OR endTime >= 1771200000000)
