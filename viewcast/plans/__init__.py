"""End-to-end jobs and table-level queries composed from the operators."""
