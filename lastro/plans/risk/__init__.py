"""Liquidity risk, fraud and credit risk signals. Duplicate rows are counted once unless a job states otherwise."""
