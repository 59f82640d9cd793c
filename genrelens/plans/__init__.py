"""End-to-end jobs: read the input tables, run the operators, write stages."""
