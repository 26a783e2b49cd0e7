"""End-to-end jobs. Each takes input and output paths and is safe to interrupt and rerun."""
