-- uses: load_accounts
SELECT *, coalesce(update_dt, create_dt) AS changed_at
FROM load_accounts
WHERE account_num IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY account_num ORDER BY changed_at DESC, valid_to DESC, client DESC, create_dt DESC, update_dt DESC) = 1
