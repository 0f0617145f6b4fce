"""Data quality checks for issues that lenient cleaning would hide: duplicates and invalid keys, codes and dates."""
