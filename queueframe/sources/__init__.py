"""Where messages live: queue tables on shared storage and brokers reached from tasks."""
