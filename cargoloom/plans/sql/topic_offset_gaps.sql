SELECT
    topic, kafka_partition,
    kafka_offset + 1 AS first_missing,
    lead(kafka_offset) OVER later - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing_messages,
    kafka_timestamp AS time_before,
    lead(kafka_timestamp) OVER later AS time_after
FROM {{messages}}
WINDOW later AS (PARTITION BY topic, kafka_partition ORDER BY kafka_offset)
QUALIFY missing_messages > 0
