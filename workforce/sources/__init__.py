"""Readers for the typed HR tables and for SQL dump text."""
