-- Each sid that sessions of a snapshot wait for.
SELECT waiter.server_id, waiter.snapshot_ts, waiter.blocking_session AS sid, count(DISTINCT waiter.sid) AS waiter_count,
    holder.serial_no, holder.status, holder.username,
    CASE WHEN holder.sid IS NOT NULL THEN holder.blocking_session IS NOT NULL END AS is_waiting
FROM session_snapshots AS waiter
LEFT JOIN session_snapshots AS holder
    ON holder.server_id = waiter.server_id AND holder.snapshot_ts = waiter.snapshot_ts
   AND holder.sid = waiter.blocking_session
WHERE waiter.blocking_session IS NOT NULL
GROUP BY ALL
