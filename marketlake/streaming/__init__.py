"""Structured Streaming ingestion: landed rows or responses are loaded per
micro-batch with the batch loaders, restartable from a checkpoint."""
