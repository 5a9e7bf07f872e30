"""Structured Streaming queries: the QC stream with its two sinks, live metrics and taps."""
