"""Writers for files, keyed tables and external stores."""
