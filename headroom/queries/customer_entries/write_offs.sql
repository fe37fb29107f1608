SELECT user_id, COUNT(*) AS entries
FROM ledger_txns
WHERE type = 'OD_WRITE_OFF'
GROUP BY user_id
