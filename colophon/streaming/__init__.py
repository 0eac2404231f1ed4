"""Tables updated incrementally by Structured Streaming as records arrive."""
