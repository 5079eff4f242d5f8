"""Reconcile one delivery or snapshot against another."""
