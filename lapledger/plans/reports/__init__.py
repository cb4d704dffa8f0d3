"""The eleven standard reports: listings, position changes, standings and teammate duels."""
