"""Preparation of text corpora for training language models: filters, duplicate removal, mixing and packing."""
