"""Summary metrics, market reports, audits and network analysis for the stored auction tables."""
