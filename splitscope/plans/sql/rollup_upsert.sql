-- Older rollup (sessions before 1772409600000) merged with a fresh one from day 20513 on, keyed on cell and hour.
WITH e AS (SELECT DISTINCT projectId, _id.experimentName AS experimentName, startTime, endTime FROM experiments),
old_s AS (SELECT DISTINCT ON (_id) * FROM user_sessions WHERE timestamp < 1772409600000),
old_x AS (
  SELECT s.projectId, s.environment, e.experimentName, g.variation, s.hourNumber, s.segments
  FROM old_s s
  JOIN e ON s.projectId = e.projectId AND s.timestamp >= e.startTime
        AND (e.endTime IS NULL OR s.timestamp <= e.endTime)
  JOIN assignments g ON g.projectId = s.projectId AND g.experimentName = e.experimentName
        AND g.userId = s.userId
),
old_u AS (SELECT projectId, environment, experimentName, variation, unnest(segments) AS segment, hourNumber FROM old_x),
old_stats AS (
  SELECT projectId, environment, experimentName, variation, segment, hourNumber,
         CAST(floor(hourNumber / 24) AS BIGINT) AS dayNumber, CAST(count(*) AS BIGINT) AS count,
         sha256(projectId || environment || experimentName || variation || segment || CAST(hourNumber AS VARCHAR)) AS _id
  FROM old_u GROUP BY projectId, environment, experimentName, variation, segment, hourNumber
),
new_s AS (SELECT DISTINCT ON (_id) * FROM user_sessions WHERE true),
new_x AS (
  SELECT s.projectId, s.environment, e.experimentName, g.variation, s.hourNumber, s.segments
  FROM new_s s
  JOIN e ON s.projectId = e.projectId AND s.timestamp >= e.startTime
        AND (e.endTime IS NULL OR s.timestamp <= e.endTime)
  JOIN assignments g ON g.projectId = s.projectId AND g.experimentName = e.experimentName
        AND g.userId = s.userId
),
new_u AS (SELECT projectId, environment, experimentName, variation, unnest(segments) AS segment, hourNumber FROM new_x),
new_stats AS (
  SELECT projectId, environment, experimentName, variation, segment, hourNumber,
         CAST(floor(hourNumber / 24) AS BIGINT) AS dayNumber, CAST(count(*) AS BIGINT) AS count,
         sha256(projectId || environment || experimentName || variation || segment || CAST(hourNumber AS VARCHAR)) AS _id
  FROM new_u GROUP BY projectId, environment, experimentName, variation, segment, hourNumber
),
n AS (SELECT * FROM new_stats WHERE dayNumber >= 20513)
SELECT * FROM n
UNION ALL
SELECT o.* FROM old_stats o WHERE NOT EXISTS (
  SELECT 1 FROM n WHERE n.projectId = o.projectId AND n.environment = o.environment AND n.experimentName = o.experimentName
    AND n.variation = o.variation AND n.segment = o.segment AND n.hourNumber = o.hourNumber)
