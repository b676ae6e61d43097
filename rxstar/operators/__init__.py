"""DataFrame -> DataFrame operators over the sales star schema."""
