"""Vehicle flow analysis, fleet allocation and rebalancing."""
