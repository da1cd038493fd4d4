"""hackney: event-time analytics on taxi ride events and text feeds, built on Spark.

The library cleanses geo-tagged ride events, bins them into a spatial grid, tags
airport terminals, counts them in tumbling and sliding event-time windows, and reports
the busiest terminal of each hour and the places that pass a popularity threshold.
It also tokenizes free text and keeps batch and running word counts.

Every operator is a DataFrame-to-DataFrame function, so the same code serves batch jobs
and Structured Streaming queries.  Sub-packages:

* ``functions``  column expressions (grid, time labels, tokenizer)
* ``sources``    schemas, readers, the ride CSV parser and the CSV exporter
* ``operators``  composable transformations (zones, windows, lateness, quality, ...)
* ``plans``      the batch jobs, one function per job
* ``streaming``  the streaming jobs and their run helpers
"""

__version__ = "0.1.0"
