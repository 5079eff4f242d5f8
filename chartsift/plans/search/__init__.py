"""Sentence search by dictionary keyword, phrase, prefix, fuzzy match, synonym or rule."""
