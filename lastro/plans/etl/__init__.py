"""ETL from delivered files to transformed CSV tables. Stages can run individually or end to end."""
