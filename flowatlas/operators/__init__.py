"""Operators that transform DataFrames of mappings into reports, lineage and statistics."""
