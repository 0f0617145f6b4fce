"""Batch jobs.

Each job has two functions: a DataFrame transformation for composition and testing, and a `(spark, data_dir)`
entry point that reads the raw tables, writes any outputs and returns the result. If the result can be
expressed in SQL, a `.sql` file named after the job is in the same directory; see `lastro.statements`.
"""
