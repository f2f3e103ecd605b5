"""Fleet telemetry: publishing hosts' CPU and memory usage to topics, and consuming those topics."""
