"""Structured Streaming job execution: restart recovery, ordering, late data handling and state persistence."""
