-- The administrator's direct privileges on each server.
SELECT server_id, username AS grantee, entry.privilege AS privilege,
    CASE WHEN list_contains(list(entry.admin_option), 'YES') THEN 'YES' ELSE 'NO' END AS admin_option
FROM (SELECT server_id, username, unnest(sys_privs) AS entry FROM db_accounts WHERE username = 'MANAGER')
WHERE entry.privilege IS NOT NULL
GROUP BY 1, 2, 3
