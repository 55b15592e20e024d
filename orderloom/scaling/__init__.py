"""Domain-independent utilities for processing large, skewed datasets."""
