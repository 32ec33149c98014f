"""Constraint audits, validated loading and referential delete actions for a florist catalogue."""
