"""Readers for the archive's input tables, with fixed schemas."""
