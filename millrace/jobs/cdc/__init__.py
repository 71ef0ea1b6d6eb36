"""Database replication jobs based on change data capture (CDC)."""
