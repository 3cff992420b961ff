"""End-to-end jobs that read the input tables, run operators and write outputs."""
