"""The star schema: staging models, dimensions, facts and their incremental updates."""
