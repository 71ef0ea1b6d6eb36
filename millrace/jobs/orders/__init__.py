"""Order pricing, scoring, tracking and reporting jobs."""
