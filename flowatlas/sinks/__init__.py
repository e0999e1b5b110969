"""Report writers and output directories with atomic commits."""
