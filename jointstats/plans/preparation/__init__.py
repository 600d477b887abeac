"""Data preparation for sharing: snapshots, partner tables, tokens, loads and quality checks."""
