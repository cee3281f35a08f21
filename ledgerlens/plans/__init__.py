"""Jobs and reports over a folder of ledger tables, the replay-safe store and the ledger pipeline."""
