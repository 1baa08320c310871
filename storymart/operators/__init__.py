"""Domain-independent distributed operators for ranking, hierarchies, graphs and similarity search."""
