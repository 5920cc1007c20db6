"""DataFrame-to-DataFrame operators: cleaning, rates, metrics, merges and reports."""
