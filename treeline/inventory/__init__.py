"""Current state and history of each tree and planting site, derived from successive loads."""
