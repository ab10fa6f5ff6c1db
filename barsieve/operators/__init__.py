"""Reusable DataFrame transformations that do not depend on the system clock or network."""
