"""Readers for the topics and tables the jobs consume."""
