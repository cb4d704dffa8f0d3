"""Estimates: bounded-memory sketches, predictions and clustering."""
