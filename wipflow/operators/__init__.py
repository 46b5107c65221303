"""DataFrame-in, DataFrame-out operators over the fab extracts and stored snapshots."""
