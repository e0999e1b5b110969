"""Brute-force reference implementations of every query in pure Python, sharing no code with the library.

Documents are parsed with the standard library, joins use nested loops and paths are enumerated exhaustively.
Each function takes a :class:`~tests.model.corpus.Corpus` and returns the query's result rows as tuples.
"""
