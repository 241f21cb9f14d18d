"""DataFrame transformations parameterised by keys, ordering columns and rules."""
