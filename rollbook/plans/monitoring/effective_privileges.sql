-- Each user's privileges, found role by role. No shortest path has more links than its server has roles.
WITH RECURSIVE roles AS (
    SELECT server_id, username, count(*) OVER (PARTITION BY server_id) AS role_count
    FROM db_accounts WHERE account_type = 'ROLE'
), links AS (
    SELECT server_id, holder, username AS role_name, role_count
    FROM (SELECT server_id, username AS holder, unnest(granted_roles) AS username FROM db_accounts)
    JOIN roles USING (server_id, username)
), reached AS (
    SELECT server_id, username, username AS holder, 0 AS distance FROM db_accounts WHERE account_type = 'USER'
    UNION
    SELECT server_id, username, role_name, distance + 1
    FROM reached JOIN links USING (server_id, holder)
    WHERE distance < role_count
)
SELECT server_id, username, entry.privilege AS privilege, min(distance) AS distance,
    count(*) FILTER (entry.admin_option = 'YES') > 0 AS can_pass_on
FROM reached
JOIN (SELECT server_id, username AS holder, unnest(sys_privs) AS entry FROM db_accounts) USING (server_id, holder)
WHERE entry.privilege IS NOT NULL
GROUP BY 1, 2, 3
