"""Reports and data-quality queries composed from ``larder.operators``.

Builders here take DataFrames and return a DataFrame; they never read files or
trigger jobs. ``larder.queries`` binds them to the tables of a folder. Next to
them, ``larder/plans/sql`` holds, for most queries, the same result stated in
plain SQL over the source tables; the test suite runs both and compares.
"""
