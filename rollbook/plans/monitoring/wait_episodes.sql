-- The runs of sightings of a blocked session without a gap of more than 90 seconds.
WITH sightings AS (
    SELECT *, snapshot_ts > lag(snapshot_ts) OVER session + INTERVAL 90 SECOND AS after_gap
    FROM (SELECT DISTINCT * FROM session_snapshots WHERE blocking_session IS NOT NULL)
    WINDOW session AS (PARTITION BY server_id, sid, serial_no ORDER BY snapshot_ts)
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY server_id, sid, serial_no ORDER BY snapshot_ts) AS episode
    FROM sightings
)
SELECT server_id, sid, serial_no, min(snapshot_ts) AS start_ts, max(snapshot_ts) AS end_ts,
    count(*) AS sighting_count, count(DISTINCT blocking_session) AS blocker_count
FROM numbered
GROUP BY server_id, sid, serial_no, episode
