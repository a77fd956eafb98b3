-- How often each change was delivered, and how far its time lies behind the latest before it.
SELECT change_id, count(*) AS delivery_count,
    (epoch_us(max(change_ts) OVER (ORDER BY change_id)) - epoch_us(change_ts)) // 1000000 AS lag_seconds
FROM register_changes
GROUP BY change_id, change_ts
