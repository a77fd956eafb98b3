-- The head of each waiting session's chain of blockers, found link by link.
WITH RECURSIVE waits AS (
    SELECT DISTINCT * FROM session_snapshots WHERE blocking_session IS NOT NULL
), walk AS (
    SELECT server_id, snapshot_ts, sid, blocking_session AS upcoming, [sid] AS path FROM waits
    UNION ALL
    SELECT server_id, snapshot_ts, walk.sid, blocking_session, list_append(path, upcoming)
    FROM walk JOIN waits USING (server_id, snapshot_ts)
    WHERE waits.sid = upcoming AND NOT list_contains(path, upcoming)
)
SELECT server_id, snapshot_ts, sid,
    CASE WHEN NOT list_contains(path, upcoming) THEN upcoming END AS root_sid,
    CASE WHEN NOT list_contains(path, upcoming) THEN len(path)::INT END AS chain_length,
    list_contains(path, upcoming) AS deadlocked
FROM walk
QUALIFY row_number() OVER (PARTITION BY server_id, snapshot_ts, sid ORDER BY len(path) DESC) = 1
