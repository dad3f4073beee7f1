"""Multi-step batch jobs that write their results to an output directory.

Every output is a `halfstar.sources.tables.Table`, so an interrupted job leaves earlier results
intact and can safely be rerun.
"""
