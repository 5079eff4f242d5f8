"""Patients: cohorts, timelines and identity."""
