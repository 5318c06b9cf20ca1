"""Table scans and sinks, CSV scans, and workbook inbox scans and decoding."""
