"""Tables that are updated incrementally instead of being rebuilt from the raw data."""
