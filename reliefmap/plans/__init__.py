"""Whole jobs: building, updating and serving tile tables."""
