"""Batch jobs run by the CLI that read from input paths and write to output paths."""
