"""Analyses of the season files: entries per meeting, reliability and lap times."""
