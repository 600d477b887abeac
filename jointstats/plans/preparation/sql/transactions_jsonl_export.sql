SELECT * FROM provider_transactions
