"""rosterkit: one de-duplicated contact roster per local chapter (hub), built with Spark.

The library combines event sign-ups, interest-form and data-entry responses and a
national contact list into per-hub rosters, classifies each member's engagement,
and produces incremental CRM exports and a typed warehouse snapshot.  Every job
runs over all hubs in one Spark plan; ``hub`` is part of every key.

Layout:

* ``sources``   declared schemas, typed scans of the sheet-shaped tables, writers.
* ``functions`` scalar Column expressions (parsing, normalising, payloads).
* ``operators`` DataFrame-to-DataFrame building blocks (joins, roll-ups, merges).
* ``plans``     end-to-end jobs and reports, each callable as ``f(spark, data_dir)``.
* ``streaming`` Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
