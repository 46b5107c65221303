"""Structured Streaming forms of the batch jobs: incremental shift totals of track-outs."""
