SELECT * FROM client_accounts
