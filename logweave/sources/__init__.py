"""Sources and sinks: Parquet directories, CSV, JDBC, stored tables and graph databases."""
