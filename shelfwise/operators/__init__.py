"""DataFrame transformations of the supply-chain jobs."""
