"""Resumable jobs that validate input, merge and write it to warehouse tables, and report results."""
