"""Reports over the ledger: listings, balances, flows, overdrafts and customers."""
