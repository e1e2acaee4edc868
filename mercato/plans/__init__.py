"""Whole jobs: each function takes a session and a folder of input tables and
returns the job's result DataFrame, writing its outputs where the job needs them."""
