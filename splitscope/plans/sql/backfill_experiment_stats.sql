-- Session rollup over sessions in [1771804800000, 1772409599999] only.
WITH s AS (SELECT DISTINCT ON (_id) * FROM user_sessions WHERE timestamp BETWEEN 1771804800000 AND 1772409599999),
e AS (SELECT DISTINCT projectId, _id.experimentName AS experimentName, startTime, endTime FROM experiments),
x AS (
  SELECT s.projectId, s.environment, e.experimentName, g.variation, s.hourNumber, s.segments
  FROM s
  JOIN e ON s.projectId = e.projectId AND s.timestamp >= e.startTime
        AND (e.endTime IS NULL OR s.timestamp <= e.endTime)
  JOIN assignments g ON g.projectId = s.projectId AND g.experimentName = e.experimentName
        AND g.userId = s.userId
),
u AS (SELECT projectId, environment, experimentName, variation, unnest(segments) AS segment, hourNumber FROM x)
SELECT projectId, environment, experimentName, variation, segment, hourNumber,
       CAST(floor(hourNumber / 24) AS BIGINT) AS dayNumber,
       CAST(count(*) AS BIGINT) AS count,
       sha256(projectId || environment || experimentName || variation || segment || CAST(hourNumber AS VARCHAR)) AS _id
FROM u GROUP BY projectId, environment, experimentName, variation, segment, hourNumber
