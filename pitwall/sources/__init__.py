"""Reading lap tables with declared schemas, and storing tables that change as a whole."""
