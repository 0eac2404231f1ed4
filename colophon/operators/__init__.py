"""DataFrame transformations. They take DataFrames, never paths, and are independent of outputs."""
