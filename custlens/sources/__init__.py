"""Readers for the tables and logs the jobs consume."""
