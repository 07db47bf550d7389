"""Reusable DataFrame operators of the shop's jobs."""
