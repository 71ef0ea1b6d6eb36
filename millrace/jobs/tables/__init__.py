"""Jobs that maintain history tables, merged tables and materialized views."""
