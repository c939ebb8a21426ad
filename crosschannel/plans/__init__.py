"""Channel reports, cross-channel reports, data checks and build jobs."""
