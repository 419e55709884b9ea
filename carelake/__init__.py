"""carelake: check, repair and report on clinic-appointment data with Spark.

The package is a set of DataFrame functions:

* ``sources``    - declared schemas and loading of the raw tables.
* ``functions``  - column expressions shared by every job (time parsing, age,
                   label and code normalisation, percentages).
* ``operators``  - the data-quality checks, repairs and reports, each a pure
                   ``DataFrame -> DataFrame`` function.
* ``plans``      - jobs that read tables from a folder, run operators and
                   write versioned results (merge, publish, refresh).
* ``streaming``  - Structured Streaming versions of the feed-driven jobs.
"""

__version__ = "0.1.0"
