"""DataFrame-to-DataFrame operators: relational helpers, revisions of the
cases feed, quality gates and the trend and per-capita analyses."""
