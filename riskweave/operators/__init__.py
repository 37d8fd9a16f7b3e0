"""DataFrame -> DataFrame building blocks of the risk workload."""
