"""Vocabulary analysis of the notes, used to improve the keyword dictionary."""
