"""Record formats, replay and consumer lag for broker topics."""
