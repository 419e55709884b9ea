"""Data-quality checks, repairs and reports as DataFrame functions."""
