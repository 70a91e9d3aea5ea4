"""Whole jobs and the named queries over a folder of tables, with SQL stating their results."""
