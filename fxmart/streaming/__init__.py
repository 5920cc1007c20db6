"""Structured Streaming jobs: continuous staging upserts, a live mart and landed-file pickup."""
