"""taxilens: Spark-native analytics for origin-destination taxi trip records.

The library turns delivered trip feeds and monthly fuel-price tables into typed
Spark tables and computes demand, route, company, fleet, fuel-cost and data
quality reports over them. Every report is a lazy DataFrame transformation made
of Spark's own operators, so Catalyst prunes, pushes down and plans it.
"""

__all__ = ["schema", "tables", "jobs"]
