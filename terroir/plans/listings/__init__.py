"""Property listings: extraction from saved result pages, incremental loads, pagination and asking prices."""
