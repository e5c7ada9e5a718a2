"""Ingest JSON documents and delimited load files into typed auction tables with enforced keys."""
