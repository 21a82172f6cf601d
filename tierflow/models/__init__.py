"""Machine learning models trained on the customer feature tables."""
