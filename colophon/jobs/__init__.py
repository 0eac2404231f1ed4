"""End-to-end jobs that read input, apply the operators and publish the result."""
