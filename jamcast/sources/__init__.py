"""Readers for the input tables, the topic stream and the tables the jobs keep."""
