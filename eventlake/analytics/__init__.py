"""Reports on events, messages and the access log, implemented as DataFrame transformations."""
