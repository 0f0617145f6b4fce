"""Warehouse tables for downstream consumers: a star schema, a change feed, month-end closes and loan schedules."""
