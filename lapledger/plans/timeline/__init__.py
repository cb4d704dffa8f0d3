"""Time-series analyses of the position log: stints, leaders, passes and incidents."""
