"""Reading tables and feed documents."""
