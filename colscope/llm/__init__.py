"""Preparation of language-model training data: archiving, language
identification, deduplication, quality and toxicity models, n-gram scoring,
benchmark decontamination, source mixing and sharding."""
