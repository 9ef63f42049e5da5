"""Column expressions for the text formats in billing exports: numbers, dates, CSV and JSON."""
