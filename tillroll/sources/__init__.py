"""Sources and sinks: table readers, the landing-file parser and atomic writers."""
