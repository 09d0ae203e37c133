"""DataFrame-to-DataFrame operators over the device, event and app tables."""
