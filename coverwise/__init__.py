"""coverwise: Spark jobs for cellular and broadband coverage data.

The library turns drive-test measurements, a 1 km national grid and premises-level
broadband releases into regional, grid and postcode products. Every public function
takes and returns Spark DataFrames (or Columns), so the work is planned by Catalyst
and runs distributed. Only small summaries reach the driver.

Subpackages:

- ``sources``   readers for CSV (typed, inferred, by header name), landed CSV lines,
                Parquet with drifting schemas, JDBC and catalog tables.
- ``sinks``     Parquet, CSV, catalog tables with save modes, GIS layers and small
                versioned tables used by incremental jobs.
- ``functions`` Column-level helpers: plain decimal text, flags, token cleaning,
                WGS84 to British National Grid, WKB decoding, point-in-polygon.
- ``operators`` DataFrame operators: box filters, relaxed union, pivots, exact and
                approximate grouped medians, spatial join, profiles, validation.
- ``plans``     the end-to-end jobs (grid medians, ingest, cleaning, rollups, extracts).
- ``streaming`` Structured Streaming versions of the grid and ingest jobs.
"""

__version__ = "0.1.0"
