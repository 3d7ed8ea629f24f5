"""Array kernels that process one batch, shard or sample of bounded size. The operators handle partitioning."""
