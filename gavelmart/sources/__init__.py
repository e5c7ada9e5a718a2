"""I/O for input tables, incoming files, published tables and scratch directories."""
