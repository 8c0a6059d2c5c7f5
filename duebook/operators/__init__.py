"""Reusable DataFrame transformations that handle key skew."""
