"""Preparing large text corpora for training language models: quality and
toxicity scores, near-duplicate and repeated-passage removal, URL rules,
language-model scores, source mixing, fingerprints and sequence packing."""
