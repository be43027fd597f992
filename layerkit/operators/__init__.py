"""DataFrame operators: projections and stamps, dedup and ranking, quality checks, contracts, keyed merges and size-checked joins."""
