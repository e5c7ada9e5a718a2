"""Models trained on the auction and retail tables."""
