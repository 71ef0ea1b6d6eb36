"""Jobs that detect attacks on user accounts from login events."""
