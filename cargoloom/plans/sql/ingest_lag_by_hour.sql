WITH lagged AS (
    SELECT inserted_at, epoch_us(inserted_at) - epoch_us(event_at) AS lag_us, count(*) OVER (PARTITION BY inserted_at) AS size
    FROM {{stored}}
), hours AS (
    SELECT
        date_trunc('hour', inserted_at) AS hour_timestamp,
        count(DISTINCT inserted_at) AS batches, count(*) AS row_count, max(size) AS largest_batch,
        count(*) - count(lag_us) AS unreadable_rows, list(lag_us ORDER BY lag_us) FILTER (lag_us IS NOT NULL) AS lags
    FROM lagged
    GROUP BY hour_timestamp
)
SELECT
    * EXCLUDE (lags),
    lags[(len(lags) + 1) // 2] AS median_lag_us, lags[(95 * len(lags) + 99) // 100] AS p95_lag_us, lags[-1] AS max_lag_us
FROM hours
