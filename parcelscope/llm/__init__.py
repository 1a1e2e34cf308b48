"""Preparation of text, web and vector corpora for training language models."""
