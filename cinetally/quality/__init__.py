"""Data quality: find, count and fix violations of the source's documented but unenforced rules."""
