"""painel: DataFrame jobs that turn raw survey, rate, listing and film-page tables into
clean stored tables and report-ready results on Apache Spark.

Sub-packages:

* ``functions``  Column expressions (text cleaning, numbers, dates, rounding, hashing).
* ``sources``    Readers and writers: Parquet inputs, CSV dialects, stored catalog tables.
* ``operators``  Reusable DataFrame operators (reshaping, statistics, ordering, keyed writes,
                 HTML extraction).
* ``plans``      End-to-end batch jobs, one function per report or load.
* ``streaming``  Structured Streaming versions of the loads and running aggregates.
"""

__version__ = "0.1.0"
