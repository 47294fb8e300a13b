"""Property sales and tax: daily facts aggregated from raw lots, chart datasets, and sale prices."""
