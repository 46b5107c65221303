"""Composite plans: lot status over paths and steps, and the lot-step snapshot."""
