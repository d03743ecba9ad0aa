"""Models built on the price table: prices, repricing risk, families, clusters and successors."""
