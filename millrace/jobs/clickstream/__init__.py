"""Clickstream analytics jobs: sessions, carts, features and timelines."""
