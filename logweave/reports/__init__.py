"""Exact reports on papers, learners and the curriculum."""
