SELECT * FROM ledger_upsert
