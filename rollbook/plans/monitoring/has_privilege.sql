-- Whether the owner of the tables may create tables on each server.
WITH held AS (
    SELECT server_id, entry.admin_option
    FROM (SELECT server_id, unnest(sys_privs) AS entry FROM db_accounts WHERE username = 'USER1')
    WHERE entry.privilege = 'CREATE TABLE'
)
SELECT DISTINCT server_id, server_id IN (SELECT server_id FROM held) AS granted,
    server_id IN (SELECT server_id FROM held WHERE admin_option = 'YES') AS can_pass_on
FROM db_accounts
