"""Reports on a retail chain's weekly sales."""
