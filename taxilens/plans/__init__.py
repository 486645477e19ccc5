"""Reports and jobs over the trip, feed and price tables.

Each report is a function from input DataFrames to a lazy result DataFrame;
reference SQL constants beside them state the same result for DuckDB.
"""
