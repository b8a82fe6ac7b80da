"""Jobs over precomputed embedding vectors."""
