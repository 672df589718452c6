"""dockflow: bike-share trip analytics as composable Spark DataFrame transformations.

Raw monthly trip records are validated and typed once (``dockflow.sources``), narrowed by
district and season (``dockflow.operators.filters``) and summarised by Spark aggregations:
busiest stations, counts, shares, mean durations, monthly trends and multi-year reports.
Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
Catalyst prunes columns, pushes filters into the scan and plans partial aggregation.
"""

__all__ = ["functions", "jobs", "operators", "plans", "schema", "session", "sources", "streaming", "tables"]
