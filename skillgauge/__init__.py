"""skillgauge: measure demand for technical skills in job-market documents with Spark.

Dated landing files are loaded into a raw table (Bronze), matched against a keyword
taxonomy into skill mentions with a seniority level (Silver, plus a dead-letter table),
and scored from 1 to 5 within each level (Gold), from which dashboard reports are read.

Sub-packages:

* ``functions`` - column expressions (paths, JSON payloads, seniority rules, scores);
* ``sources``   - readers and writers for the landing listing and the lake tables;
* ``operators`` - DataFrame-to-DataFrame building blocks (ingest, matching, scoring,
  reports, audits);
* ``plans``     - table-level jobs that read a folder of tables and run the operators;
* ``streaming`` - incremental versions of ingest, normalisation and counting.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
