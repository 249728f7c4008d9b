"""Top-N recommendations, built from logged predictions or by scoring unseen movies with each model type."""
