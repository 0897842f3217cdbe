"""Report and analysis plans over the crash-feed tables."""
