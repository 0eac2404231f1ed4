"""Algorithms on the bipartite paper-author graph. None of them generates co-author pairs."""
