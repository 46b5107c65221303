"""Sources and sinks: declared schemas, extract scans, stores and batch manifests."""
