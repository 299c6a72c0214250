SELECT * FROM (SELECT * FROM {{batch_stats}} UNION ALL SELECT NULL, 0, 0, 0, 0, 0, 0)
ORDER BY stats_timestamp DESC NULLS LAST
LIMIT 1
