"""DataFrame operators: reports, data-quality rules, merges and table maintenance."""
