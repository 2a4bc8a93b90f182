"""Reusable DataFrame operators composed by the jobs in ``painel.plans``."""
