"""Metrics derived from discharge data for hospitals, the state and researchers."""
