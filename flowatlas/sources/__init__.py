"""Readers that parse raw XML files into one nested row per mapping."""
