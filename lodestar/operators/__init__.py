"""DataFrame operators: popularity, distances, farthest-first, coresets and the greedy solver."""
