"""End-to-end jobs that read, validate and write data, and can resume after an interruption."""
