"""Price patterns and trading signals in stock tick data."""
