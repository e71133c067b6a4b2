"""reelrank: film-ratings and recommendation data work on Spark.

The package cleans a title-keyed personal watch list and a public rating log,
matches titles to a catalog, enriches items with plot text and tags, extracts
plot keywords and ranks items by content similarity, turns a dump of
encyclopedia film pages into indexed link/title training pairs, and trains,
tunes and applies ALS collaborative-filtering models.

Layout:

* ``sources``   - readers and writers (parquet tables, CSV/TSV, JSON text).
* ``functions`` - column expressions shared by several operators.
* ``operators`` - DataFrame-in, DataFrame-out building blocks.
* ``plans``     - end-to-end jobs over a folder of raw tables.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
