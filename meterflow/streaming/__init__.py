"""Incremental processing: decode uplinks as they arrive and refresh verdicts."""
