"""End-to-end jobs that chain operators, persist results and can resume after an interruption."""
