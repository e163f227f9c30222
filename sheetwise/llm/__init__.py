"""Preparing text corpora for training language models: filtering, de-duplication,
search, mixing, tokenizing and packing, each as a distributed job."""
