-- The pairs of sessions that block each other.
SELECT DISTINCT server_id, snapshot_ts, a.sid AS sid_a, b.sid AS sid_b
FROM session_snapshots AS a JOIN session_snapshots AS b USING (server_id, snapshot_ts)
WHERE a.blocking_session = b.sid AND b.blocking_session = a.sid AND a.sid < b.sid
