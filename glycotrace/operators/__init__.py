"""DataFrame transformations. Each processes all participants at once."""
