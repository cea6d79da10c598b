"""End-to-end jobs. Each takes ``(spark, tables_dir)``, reads the tables it needs from that
folder (``<name>.parquet``) and returns its result as a DataFrame. Jobs that state their
result in SQL carry it as a ``*_SQL`` constant beside the job (DuckDB dialect, over views
named after the input tables); the tests compare both."""
