"""Preparing text for training language models: deduplication, filtering, scoring, mixing,
tokenizing, nearest neighbours and web archives, each as Spark jobs over whole tables."""
