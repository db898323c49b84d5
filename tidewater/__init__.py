"""tidewater: fishing effort, marine zones and protection analytics on Spark DataFrames.

Subpackages:

- ``sources``   readers, validation, ingest jobs and writers
- ``functions`` column expressions (bins, calendar, flags, geodesy)
- ``operators`` reusable table operators (edge tables, point-in-polygon join,
  planar overlay, regression, density)
- ``plans``     the analyses, each a function from DataFrames to a DataFrame
- ``streaming`` incremental versions of the ingest and running totals
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
