"""Tables maintained incrementally with Structured Streaming. Late-arriving rows are never dropped."""
