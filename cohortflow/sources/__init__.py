"""Readers of the landed inputs and writers of the exports."""
