"""Readers for input tables, landed API responses, history files and published pages."""
