"""Reading and writing: the input tables with declared types (``tables``), Parquet datasets and
spreadsheet deliveries (``sinks``), club workbooks as tables (``workbooks``) and the small
per-file spreadsheet helpers used inside tasks (``xlsx``)."""
