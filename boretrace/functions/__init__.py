"""Rig constants and column expressions shared across jobs."""
