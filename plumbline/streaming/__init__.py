"""Streaming checks that update incrementally as rows or files arrive."""
