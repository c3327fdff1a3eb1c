"""Scheduled jobs: sync, export, graph load and storage maintenance."""
