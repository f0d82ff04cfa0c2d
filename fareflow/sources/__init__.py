"""Readers for the ride history, the ride feed and the model store."""
