"""Readers for input tables and workbooks, and writers for output tables."""
