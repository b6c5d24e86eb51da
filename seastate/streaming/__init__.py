"""Incremental and streaming jobs: card files and log lines as they arrive."""
