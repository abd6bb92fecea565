"""DataFrame -> DataFrame operators over transaction lines and customers."""
