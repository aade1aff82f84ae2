"""Read inputs and write outputs: CSV files, Parquet tables and uploaded league folders."""
