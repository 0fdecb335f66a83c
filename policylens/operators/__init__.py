"""DataFrame-to-DataFrame operators: filters, projection, counts, ranking, runs, revisions."""
