"""Readers for input tables, downloads and folders of raw files. All schemas are explicit."""
