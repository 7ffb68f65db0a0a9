"""DataFrame-to-DataFrame operators of the event-log pipeline."""
