"""Declarative multi-table plans: replication routes and schema policies."""
