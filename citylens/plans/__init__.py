"""Complete jobs: read inputs from a data folder, run operators, write outputs."""
