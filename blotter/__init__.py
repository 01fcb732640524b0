"""Spark analytics for city incident records.

The library works on a star of one fact table of crimes and two label
dimensions (crime descriptions and jurisdictions), plus the two raw inputs that
feed the fact table: XML day documents and manually keyed entries.  Every
operator takes and returns DataFrames; nothing is collected to the driver.

Modules:

* ``blotter.sources``   - table readers and writers (Parquet, JDBC, file streams)
* ``blotter.functions`` - column expressions: day parsing, code decoding, XML
* ``blotter.operators`` - reports, counts, statistics and data-quality checks
* ``blotter.plans``     - multi-step jobs: import, entry, export, normalise, refresh
* ``blotter.streaming`` - Structured Streaming versions of the ingest and counts
* ``blotter.jobs``      - one entry point per job, taking (spark, tables folder)

``python -m blotter JOB FOLDER OUTPUT`` runs one job and writes its result.
"""

__version__ = "0.1.0"
