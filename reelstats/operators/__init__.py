"""Reusable DataFrame operators over catalog and rating tables."""
