"""The seven treated (cleaned and enriched) tables. Each preserves its input rows and passes through extra columns."""
