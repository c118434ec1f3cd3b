"""End-to-end jobs that read from a source, write to a target and report the results."""
