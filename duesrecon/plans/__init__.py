"""Jobs, each a function of ``(spark, data_dir)`` returning a DataFrame: the reconciliation
(``reconcile``, ``matching``), standardization, quarantines, reports, audits, deliveries and
club workbooks, plus the DuckDB statements of their rules (``statements``)."""
