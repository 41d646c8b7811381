"""Reusable DataFrame -> DataFrame operators.

Operators take column names and parameters, never collect data to the driver,
never cache and never create a session. They compose with ``DataFrame.transform``.
"""
