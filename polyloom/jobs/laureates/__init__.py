"""Prize laureates: import from an API, link to the graph, reconcile and enrich."""
