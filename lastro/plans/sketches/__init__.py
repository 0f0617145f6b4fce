"""Approximate aggregates using compact, mergeable sketches to avoid sorting or shuffling the full ledger."""
