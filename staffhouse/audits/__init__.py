"""Data-quality reports on extracts, change feeds and the access log."""
