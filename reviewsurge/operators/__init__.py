"""Reusable DataFrame operators with configurable thresholds and no dependency on storage paths."""
