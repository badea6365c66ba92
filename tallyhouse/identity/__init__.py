"""Entity resolution and change history for supplier names and item codes."""
