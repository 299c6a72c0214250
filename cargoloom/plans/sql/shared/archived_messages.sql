-- The raw archive without its time of writing.
SELECT topic, kafka_partition, kafka_offset, kafka_timestamp, payload AS raw_value FROM {{messages}}
