"""Composable DataFrame transformations used by the batch and streaming jobs."""
