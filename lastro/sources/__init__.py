"""Readers for the bank's Parquet tables and for the CSV files and workbooks that branches deliver."""
