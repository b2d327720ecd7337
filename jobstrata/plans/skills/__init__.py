"""Skill analytics: extraction from descriptions, skill events and co-occurrence."""
