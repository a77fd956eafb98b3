-- Each username seen on a server where it is not an open user account.
SELECT server_id, username, account_type IS NOT NULL AS account_exists, account_status,
    count(DISTINCT (sid, serial_no)) AS session_count, max(snapshot_ts) AS last_seen
FROM session_snapshots LEFT JOIN (FROM db_accounts WHERE account_type = 'USER') USING (server_id, username)
WHERE username IS NOT NULL AND account_status IS DISTINCT FROM 'OPEN'
GROUP BY ALL
