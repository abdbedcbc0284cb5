"""Readers of landed tables and parsers of landed feed responses."""
