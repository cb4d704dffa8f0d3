"""Analyses of the archive: championships, careers, circuits and head-to-head records."""
