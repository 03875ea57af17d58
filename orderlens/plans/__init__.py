"""Named analyses. Each takes DataFrames and returns a DataFrame without modifying any table.

Nearly all are lazy. The few that reuse an intermediate result materialise it in the scratch
directory when they are called.
"""
