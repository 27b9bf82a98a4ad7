"""Reading and writing: input tables, CSV files, catalog tables and JDBC."""
