"""DataFrame-to-DataFrame operators: store, enrichment, terms, similarity, clicks, serving, checks."""
