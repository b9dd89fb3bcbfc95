"""Territory emblems, resolved from stored knowledge base responses."""
