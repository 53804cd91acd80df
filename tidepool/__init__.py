"""tidepool: order ingest, change capture and event-time analytics on Spark.

Every job is a function from DataFrames (batch or streaming) to a DataFrame,
with reading and writing kept at the edges.  The sub-packages are:

* ``sources``   - topic frames, order / basket / changelog decoding, captured
                  database changes, catalog and view access.
* ``functions`` - column expressions: time parsing and formatting, partition
                  values, change codes, named SQL functions.
* ``operators`` - aggregations, event-time windows, latest-version reduction,
                  change replay and enrichment joins.
* ``plans``     - warehouse tables and the loads that fill and publish them.
* ``streaming`` - Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
