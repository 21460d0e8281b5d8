"""Sources and sinks: the incident feed, side tables and report documents."""
