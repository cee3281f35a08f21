"""Column expressions over transaction documents and stored ledger rows."""
