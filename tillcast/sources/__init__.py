"""Readers for input tables and writers for job outputs."""
