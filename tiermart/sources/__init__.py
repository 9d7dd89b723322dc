"""Table sources and sinks: declared schemas, batch and stream scans,
layer namespaces, keyed snapshots and clustered writes."""
