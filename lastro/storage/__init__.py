"""Output storage: the shared working directory, stored tables and CSV exports."""
