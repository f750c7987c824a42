"""Landed sources: typed reads, validation into observations, workbook extraction."""
