"""Row-level operators: filters, dimension joins, coverage, per-second quotes, neighbours, profile."""
