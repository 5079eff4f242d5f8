"""The missing-code audit: reports, incremental maintenance and analytics."""
