"""Membership payment reconciliation on Spark.

The library cleans a member register, a fee schedule and the payments received, and checks
every payment against the fee for the member's age band and period.  It is organised as

* ``functions`` - column expressions (date parsing, text cleaning, ages, age bands, flags);
* ``operators`` - DataFrame-to-DataFrame steps (repeated keys, cleaning, joins, audits);
* ``sources``   - table readers and writers, including club spreadsheet exports;
* ``plans``     - whole jobs composed from the operators, each taking ``(spark, data_dir)``;
* ``streaming`` - the reconciliation run continuously over an arriving payment feed.

Every transformation is lazy and declarative so that Catalyst can push filters and
projections into the Parquet scans and pick the join strategies.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
