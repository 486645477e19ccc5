"""Column-agnostic table operators: reshaping, joins, ranking, deduplication,
quantiles, least squares and iterative graph algorithms."""
