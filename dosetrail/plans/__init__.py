"""End-to-end batch jobs: each chains sources and operators and writes its outputs to a directory."""
