"""Stateful counting and deduplication that survive restarts, and jobs that manage checkpointed state."""
