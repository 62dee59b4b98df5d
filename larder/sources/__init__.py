"""Readers for the three source systems, and typed views of their rows."""
