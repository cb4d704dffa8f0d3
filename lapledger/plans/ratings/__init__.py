"""Iterative comparisons of drivers across teams and series: networks and ratings.

Every loop keeps its state in a table, one row per driver, and stages it after each step. Only sums
and counts come back to the application.
"""
