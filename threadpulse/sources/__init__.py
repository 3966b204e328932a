"""Reading and writing: Parquet tables, incoming CSV lines, CSV files and JDBC."""
