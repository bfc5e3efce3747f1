"""Readers for landed inputs and the stored demand history."""
