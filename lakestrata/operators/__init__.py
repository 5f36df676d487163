"""DataFrame-to-DataFrame building blocks: de-duplication, merges, history, pivots, checks, layout."""
