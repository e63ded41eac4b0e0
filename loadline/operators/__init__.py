"""DataFrame-to-DataFrame operators over usage tables."""
