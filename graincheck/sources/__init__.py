"""Reading the desk's extracts with declared schemas, and writing tables as commit logs."""
