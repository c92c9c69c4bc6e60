"""DataFrame -> DataFrame operators over the log, the dimensions and the warehouse."""
