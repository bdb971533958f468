"""Reading the raw tables with declared schemas, text readers and result sinks."""
