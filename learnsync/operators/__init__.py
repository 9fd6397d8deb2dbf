"""DataFrame-in, DataFrame-out steps of a sync run."""
