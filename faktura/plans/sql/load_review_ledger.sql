-- The cleaned ledger.
SELECT * FROM ({{clean_ledger}})
