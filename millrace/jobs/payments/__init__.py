"""Running totals, statistics and routing of card payments."""
