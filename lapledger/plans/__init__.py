"""Jobs and analyses, with one package per subject area.

In each package, `queries` contains the entry points that take a SparkSession and a data directory,
`sql` contains equivalent DuckDB queries for the tests, and the other modules transform DataFrames.
"""
