-- The sessions on circles of waits, found link by link.
WITH RECURSIVE waits AS (
    SELECT DISTINCT * FROM session_snapshots WHERE blocking_session IS NOT NULL
), walk AS (
    SELECT server_id, snapshot_ts, sid, blocking_session AS upcoming, [sid] AS path FROM waits
    UNION ALL
    SELECT server_id, snapshot_ts, walk.sid, blocking_session, list_append(path, upcoming)
    FROM walk JOIN waits USING (server_id, snapshot_ts)
    WHERE waits.sid = upcoming AND NOT list_contains(path, upcoming)
)
SELECT server_id, snapshot_ts, sid, list_min(path) AS cycle_id, len(path)::INT AS cycle_length
FROM walk
WHERE upcoming = sid
