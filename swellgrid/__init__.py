"""swellgrid: coastal surf-forecast analytics on Spark.

The package turns raw hourly weather, marine, tide and daylight feeds into a
scored hourly table, a daily rollup and a set of data-quality reports.  Every
step is a plain ``DataFrame -> DataFrame`` function so Catalyst sees one
logical plan per published table.

Layout:

* ``sources``   - declared schemas, raw table readers, payload decoders
* ``functions`` - Column expressions: angles, scoring curves, time, text
* ``operators`` - DataFrame operators: alignment, tides, scoring, merges,
                  stations and data-quality checks
* ``plans``     - jobs that read the tables of a data folder and build one
                  published result each
* ``streaming`` - Structured Streaming versions of the incremental loads
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
