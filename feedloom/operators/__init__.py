"""DataFrame operators of the load: schema reconciliation, deduplication,
positions and limits, contracts and the write dispositions."""
