"""Reusable DataFrame operators for reconciliation jobs."""
