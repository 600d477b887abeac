SELECT line_id, file_name, target_table, reason FROM account_lines WHERE reason IS NOT NULL
UNION ALL
SELECT line_id, file_name, target_table, reason FROM payment_lines WHERE reason IS NOT NULL
UNION ALL
SELECT line_id, file_name, target_table, 'unknown_target' FROM landed
WHERE target_table NOT IN ('provider_users', 'provider_transactions')
