"""Fraud detection jobs for card payments."""
