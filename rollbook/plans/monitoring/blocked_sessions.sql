-- Each sighting of a session that waits for another.
SELECT DISTINCT * FROM session_snapshots WHERE blocking_session IS NOT NULL
