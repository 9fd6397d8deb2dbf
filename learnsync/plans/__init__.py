"""Whole jobs: staging, planning, outbox, state, and one callable per report."""
