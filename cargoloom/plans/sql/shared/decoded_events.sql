-- The shipment detail without its time of writing.
SELECT * EXCLUDE (kafka_timestamp, event_time) FROM {{good_messages}}
