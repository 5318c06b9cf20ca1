"""Structured Streaming jobs: deal enrichment, board-change counts and the workbook inbox."""
