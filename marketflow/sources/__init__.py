"""Sources and sinks: input tables, price files, prepared splits, and published and incrementally updated tables."""
