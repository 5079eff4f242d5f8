"""Jobs for hospital stays and their billing data."""
