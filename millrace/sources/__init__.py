"""Input definitions, output storage and connectors."""
