"""Storage layer: shared scratch space, atomic releases and incrementally updated tables."""
