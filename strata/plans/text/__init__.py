"""Comment text: cleaning, term tables, TF-IDF, rebalancing and toxicity models."""
