-- Assignment keys with more than one distinct variation.
SELECT projectId, experimentName, userId, list_sort(list_distinct(list(variation))) AS variations,
       CAST(count(*) AS BIGINT) AS rows
FROM assignments GROUP BY ALL HAVING count(DISTINCT variation) >= 2
