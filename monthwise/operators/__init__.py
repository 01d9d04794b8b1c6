"""DataFrame operators: month expansion, rollups, reports, cleaning,
validation, merges and per-user sequence analytics."""
