"""Readers for tables and text inputs, and writers for text, tables and key-value files."""
