"""Extracts, exports and maintenance for the document collection."""
