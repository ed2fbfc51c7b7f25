"""Graph algorithms: centrality, community detection and co-occurrence."""
