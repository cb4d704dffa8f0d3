"""Output sinks: Parquet tables, versioned tables and relational databases.

Each table supports only one writer at a time.
"""
