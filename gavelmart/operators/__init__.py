"""Skew-resistant DataFrame operators that stay parallel when a hot key dominates the data."""
