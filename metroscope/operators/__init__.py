"""Composable DataFrame operators shared by the jobs.

Each takes and returns a DataFrame (or Column), takes column names as
parameters and never collects data rows to the driver.
"""
