"""Entry points for scheduled jobs. Each takes a source, a warehouse directory and the run timestamp."""
