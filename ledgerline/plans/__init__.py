"""Retail models composed from the generic operators."""
