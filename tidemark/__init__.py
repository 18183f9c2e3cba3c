"""tidemark: harmonize long-format water-quality measurements on Spark.

The library turns raw monitoring exports into a seven-column reporting
delivery: it translates source codes through mapping tables, filters on
quality, resolves duplicate observations, converts units, derives compound
parameters, appends side feeds (laboratory and manual assessments) and
states which parameters were not measured.  It also drafts crosswalks
between code systems, computes legacy daily means and returns its audits as
DataFrames.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from
Spark's own relational operators, so Catalyst prunes columns, pushes
filters into the Parquet scan and plans the joins.
"""

__version__ = "0.1.0"
