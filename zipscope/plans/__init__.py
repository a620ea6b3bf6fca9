"""Whole jobs and one function per published table, each taking (spark, input_dir)."""
