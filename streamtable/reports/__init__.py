"""Reports on users, events and service health, implemented as DataFrame transformations."""
