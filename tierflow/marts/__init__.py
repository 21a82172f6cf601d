"""Gold-tier tables, metrics, features, views and report measures."""
