"""Runnable reports and jobs: each takes a session and a folder of raw tables."""
