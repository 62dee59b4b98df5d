"""Domain-agnostic DataFrame operators.

Column names are interpolated into SQL expressions, so they must be valid unquoted identifiers.
"""
