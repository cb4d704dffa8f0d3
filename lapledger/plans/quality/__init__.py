"""Data quality checks for issues that loads and reports silently skip, and name cleanup helpers."""
