"""Points ledger jobs: running balances, FIFO allocation and programme liability."""
