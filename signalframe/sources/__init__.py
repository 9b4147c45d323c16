"""Readers for delivered recording files and the live sample feed."""
