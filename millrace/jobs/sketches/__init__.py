"""Approximate queries using fixed-size sketches."""
