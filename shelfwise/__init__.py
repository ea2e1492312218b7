"""shelfwise: Spark jobs for product catalogues and their customer reviews.

The package is organised by role:

* ``sources``   - declared table schemas, readers for the typed tables, the
                  text export and CSV files, and sinks (JSON reports, tables).
* ``functions`` - column expressions (nested access, literal parsing, id
                  extraction, rounding, date helpers).
* ``operators`` - DataFrame-to-DataFrame building blocks (profiles, joins,
                  quantiles, enrichment, change-feed merges, ML helpers).
* ``plans``     - complete analyses over a data folder, each a function of
                  ``(spark, data_dir)`` returning a DataFrame, plus the job
                  runners that write tables and result documents.
* ``streaming`` - Structured Streaming versions of the review and catalogue
                  jobs, with checkpointed state and exactly-once sinks.

``python -m shelfwise list | run | explain`` lists the jobs, runs one into a
table, or prints its physical plan. Functions named ``run_*`` in ``plans``
write tables and result documents atomically.
"""

__version__ = "0.1.0"
