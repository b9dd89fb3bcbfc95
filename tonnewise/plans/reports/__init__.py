"""The published datasets and comparisons built on them."""
