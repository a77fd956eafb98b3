-- Whether each server has the administrator's account, and its status.
SELECT server_id, bool_or(username = 'MANAGER' AND account_type = 'USER') AS account_exists,
    max(account_status) FILTER (username = 'MANAGER' AND account_type = 'USER') AS account_status
FROM db_accounts
GROUP BY server_id
