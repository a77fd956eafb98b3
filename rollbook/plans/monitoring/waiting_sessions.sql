-- The sessions whose sid is among the blocked ones of their snapshot.
SELECT DISTINCT * EXCLUDE (blocking_session)
FROM session_snapshots
SEMI JOIN (FROM session_snapshots WHERE blocking_session IS NOT NULL) USING (server_id, snapshot_ts, sid)
