"""Entry points for scheduled jobs. Each reads its input from storage and commits its output."""
